-- The 14 core tables, each as a prefix and a kind.
SELECT prefix, kind
FROM unnest(['hub_', 'sat_', 'link_vacancy_']) AS prefixes(prefix),
     unnest(['vacancy', 'employer', 'experience', 'area', 'salary']) AS kinds(kind)
WHERE prefix || kind <> 'link_vacancy_vacancy'
