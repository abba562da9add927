-- Sums over the rows before each daily row, for three lookbacks. Hours are in hundredths.
WITH numbered AS (
    SELECT
        *,
        round(avg_login_hour * 100)::HUGEINT AS hour,
        row_number() OVER (PARTITION BY user_id ORDER BY date, employee_name, department, week_number) AS position
    FROM user_daily_activity
), sums AS (
    SELECT
        lookback, today.user_id, today.position,
        count(past.position) AS n,
        sum(past.daily_events) AS event_sum,
        n * sum(past.daily_events::HUGEINT * past.daily_events) - event_sum * event_sum AS event_spread,
        count(past.off_hours_events) AS off_n,
        sum(past.off_hours_events) AS off_sum,
        sum(past.downloads + past.exports) AS exfil_sum,
        count(past.hour) AS hour_n,
        sum(past.hour) AS hour_sum,
        hour_n * sum(past.hour * past.hour) - hour_sum * hour_sum AS hour_spread
    FROM (SELECT *, unnest([7, 14, 28]) AS lookback FROM numbered) today
    LEFT JOIN numbered past ON past.user_id = today.user_id
        AND past.position < today.position AND past.position >= today.position - lookback
    GROUP BY lookback, today.user_id, today.position
)
SELECT * FROM numbered JOIN sums USING (user_id, position)
