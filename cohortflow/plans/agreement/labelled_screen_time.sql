SELECT DISTINCT id, age, sii AS true_label, round_even(internet_hours, 0)::INTEGER AS predicted_label,
       list_count(list_value(*COLUMNS('^pciat_\d'))) AS answers
FROM participants
WHERE sii IS NOT NULL AND internet_hours IS NOT NULL
