SELECT DISTINCT id, vacancy_name, type, grade FROM (${labelled_snapshots})
