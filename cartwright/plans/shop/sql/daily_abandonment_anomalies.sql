WITH calendar AS (
    SELECT site_id, unnest(generate_series(
        min(created_ts::DATE), (SELECT max(created_ts::DATE) FROM cart), INTERVAL 1 DAY))::DATE AS date
    FROM cart GROUP BY site_id
), counted AS (
    SELECT d.site_id, date, count(cart_id) AS cart_count
    FROM calendar d
    LEFT JOIN cart c ON c.site_id IS NOT DISTINCT FROM d.site_id AND c.created_ts::DATE = d.date
    GROUP BY ALL
), judged AS (
    SELECT *,
        CASE WHEN count(*) OVER earlier = 8 THEN median(cart_count::DOUBLE) OVER earlier END
            AS usual_count,
        CASE WHEN count(*) OVER earlier = 8 THEN mad(cart_count::DOUBLE) OVER earlier END AS spread
    FROM counted
    WINDOW earlier AS (
        PARTITION BY site_id, dayofweek(date) ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE WHEN usual_count IS NULL THEN 'too_early'
        WHEN abs(cart_count - usual_count) <= 5 * greatest(spread, 1) THEN 'normal'
        WHEN cart_count > usual_count THEN 'spike' ELSE 'slump' END AS status
FROM judged
