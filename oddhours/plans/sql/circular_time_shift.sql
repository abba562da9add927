-- Hours are in ten-thousandths until the end.
WITH vectors AS (
    SELECT user_id, employee_name, department, date, week_number,
           avg(sin(hour_of_day % 24 * pi() / 12)) AS y, avg(cos(hour_of_day % 24 * pi() / 12)) AS x
    FROM access_logs
    GROUP BY ALL
), days AS (
    SELECT * EXCLUDE (x, y),
           if(sqrt(x * x + y * y) >= 1e-6, round(atan2(y, x) * 1200 / pi() + 2400)::BIGINT % 2400 * 100, NULL) AS hour
    FROM vectors
), histories AS (
    SELECT *, list(hour) OVER past AS hours, count(hour) OVER past AS n,
           avg(sin(hour * pi() / 120000)) OVER past AS y, avg(cos(hour * pi() / 120000)) OVER past AS x
    FROM days
    WINDOW past AS (
        PARTITION BY user_id ORDER BY date, employee_name, department, week_number
        ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past > 0
), baselines AS (
    SELECT *, if(sqrt(x * x + y * y) >= 1e-6, round(atan2(y, x) * 120000 / pi() + 240000)::BIGINT % 240000, NULL) AS usual
    FROM histories
), distances AS (
    SELECT *, 120000 - abs(120000 - abs(hour - usual)) AS shift,
           if(n > 1, list_sum([((120000 - abs(120000 - abs(h - usual))) ** 2)::BIGINT FOR h IN hours]), NULL) AS squares
    FROM baselines
)
SELECT
    user_id, employee_name, department, date, week_number,
    hour / 1e4 AS circular_hour, usual / 1e4 AS baseline_hour, shift / 1e4 AS shift_hours,
    sqrt(squares / (n - 1)) / 1e4 AS spread_hours,
    if(squares > 0, least((floor(sqrt(40000 * shift * shift * (n - 1) // squares))::BIGINT + 1) // 2, 500), 0) / 100
        AS circular_shift_score
FROM distances
