SELECT id,
       (enroll_season IS NOT DISTINCT FROM 'Winter')::INTEGER AS enrolled_winter,
       (enroll_season IS NOT DISTINCT FROM 'Spring')::INTEGER AS enrolled_spring,
       (enroll_season IS NOT DISTINCT FROM 'Summer')::INTEGER AS enrolled_summer,
       (enroll_season IS NOT DISTINCT FROM 'Fall')::INTEGER AS enrolled_fall,
       known::INTEGER AS seasons_known,
       len(regexp_extract_all(visits, 'Winter')) / nullif(known, 0) AS winter_share,
       len(regexp_extract_all(visits, 'Spring')) / nullif(known, 0) AS spring_share,
       len(regexp_extract_all(visits, 'Summer')) / nullif(known, 0) AS summer_share,
       len(regexp_extract_all(visits, 'Fall')) / nullif(known, 0) AS fall_share,
       coalesce(1 IN (winter_share, spring_share, summer_share, fall_share), false) AS single_season,
       len(list_filter([winter_share, spring_share, summer_share, fall_share], lambda share: share = 0))::INTEGER AS absent_seasons
FROM (
    SELECT DISTINCT id, enroll_season, list_count(list_value(*COLUMNS('_season$'))) AS known,
           concat_ws('|', *COLUMNS('_season$')) AS visits
    FROM participants
)
