"""Entity resolution for employers, vacancies and titles with differing ids or wording."""
