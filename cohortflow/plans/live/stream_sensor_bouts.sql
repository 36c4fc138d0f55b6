SELECT id, bout_start, samples, enmo, anglez FROM ({{sensor_bouts}})
