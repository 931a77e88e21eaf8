-- The mean of the positive bounds, null if there is none.
nullif(greatest(salary_from, 0)::DECIMAL(20, 2) + greatest(salary_to, 0), 0)
    * if(salary_from > 0 AND salary_to > 0, 0.5, 1.0)
