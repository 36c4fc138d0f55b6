SELECT *, unnest(range(if(sii = 3, 5, 1)))::INTEGER AS copy_no FROM ({{packed_participants}})
