-- The columns type and grade, from vacancy_name.
CASE WHEN regexp_matches(vacancy_name, 'Data Engineer|Инженер данных|Дата Инженер')
         THEN 'Data Engineer'
     WHEN regexp_matches(vacancy_name, 'Data Analyst|Аналитик данных') THEN 'Data Analyst'
     WHEN regexp_matches(vacancy_name, 'Data Scientist') THEN 'Data Scientist'
END AS type,
CASE WHEN regexp_matches(vacancy_name, 'Intern|Стажер') THEN 'Intern'
     WHEN regexp_matches(vacancy_name, 'Junior|Младший') THEN 'Junior'
     WHEN regexp_matches(vacancy_name, 'Middle|Старший') THEN 'Middle'
     WHEN regexp_matches(vacancy_name, 'Senior|Ведущий') THEN 'Senior'
     WHEN regexp_matches(vacancy_name, 'Team Lead|Руководитель группы') THEN 'Team Lead'
END AS grade
