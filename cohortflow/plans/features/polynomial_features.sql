SELECT id, term // 16 AS age_power, term // 4 % 4 AS bmi_power, term % 4 AS hours_power,
       age ^ age_power * if(bmi_power = 0, 1, physical_bmi ^ bmi_power) * if(hours_power = 0, 1, internet_hours ^ hours_power) AS term_value
FROM (SELECT DISTINCT id, age, physical_bmi, internet_hours, unnest(range(64))::INTEGER AS term FROM participants)
WHERE age_power + bmi_power + hours_power BETWEEN 1 AND 3
