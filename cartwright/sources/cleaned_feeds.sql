-- The feeds after cleaning, under plain names. Every job's statement is run below this clause.
WITH
cart_version AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(p_totalprice) THEN p_totalprice END AS p_totalprice,
        CASE WHEN isfinite(p_code) THEN p_code END AS p_code)
    FROM carts
),
entry_version AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(p_product) THEN p_product END AS p_product,
        CASE WHEN isfinite(p_quantity) THEN p_quantity END AS p_quantity,
        CASE WHEN isfinite(p_totalprice) THEN p_totalprice END AS p_totalprice)
    FROM cart_entries
),
ranked_cart AS (
    SELECT *, row_number() OVER (
        PARTITION BY pk
        ORDER BY modifiedts DESC, createdts, p_totalprice, p_user, p_site, p_deliveryaddress,
            p_paymentmode, p_paymentinfo, p_code, p_guid, p_statusinfo, p_name, batch_no) AS place
    FROM cart_version
    WHERE pk IS NOT NULL AND createdts IS NOT NULL AND modifiedts IS NOT NULL
),
ranked_entry AS (
    SELECT *, row_number() OVER (
        PARTITION BY pk
        ORDER BY modifiedts DESC, createdts, p_order, p_product, p_quantity, p_totalprice,
            typepkstring, ownerpkstring, batch_no) AS place
    FROM entry_version
    WHERE pk IS NOT NULL AND createdts IS NOT NULL AND modifiedts IS NOT NULL
),
valid_cart AS (
    SELECT pk AS cart_id, createdts AS created_ts, modifiedts AS modified_ts,
        TRY_CAST(p_totalprice::VARCHAR AS DECIMAL(18, 4)) AS cart_total, p_totalprice AS price,
        p_user AS user_id, p_site AS site_id, p_deliveryaddress AS address_id,
        p_paymentmode AS payment_mode_id, p_paymentinfo AS payment_info_id,
        TRY_CAST(trunc(p_code) AS BIGINT) AS cart_code, p_guid AS guid,
        p_statusinfo AS status_info, p_name AS cart_name, batch_no, place
    FROM ranked_cart
),
valid_entry AS (
    SELECT pk AS entry_id, createdts AS created_ts, modifiedts AS modified_ts, p_order AS cart_id,
        TRY_CAST(trunc(p_product) AS BIGINT) AS product_id,
        TRY_CAST(trunc(p_quantity) AS BIGINT) AS quantity,
        TRY_CAST(p_totalprice::VARCHAR AS DECIMAL(18, 4)) AS entry_total, p_totalprice AS price,
        batch_no, place
    FROM ranked_entry
),
cart AS (SELECT * FROM valid_cart WHERE place = 1),
entry AS (SELECT * FROM valid_entry WHERE place = 1),
address AS (
    SELECT pk AS address_id, p_region AS region_id, p_postalcode AS postal_code
    FROM addresses
    WHERE pk IS NOT NULL AND createdts IS NOT NULL AND modifiedts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pk ORDER BY modifiedts DESC, createdts, p_region, p_postalcode) = 1
),
state AS (
    SELECT pk AS region_id, p_isocodeshort AS state_code
    FROM regions
    WHERE pk IS NOT NULL AND createdts IS NOT NULL AND modifiedts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pk ORDER BY modifiedts DESC, createdts, p_isocodeshort) = 1
),
payment_mode AS (
    SELECT pk AS payment_mode_id, p_code AS payment_code
    FROM payment_modes
    WHERE pk IS NOT NULL AND createdts IS NOT NULL AND modifiedts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modifiedts DESC, createdts, p_code) = 1
),
payment_info AS (
    SELECT pk AS payment_info_id, min(p_installments) AS installments
    FROM payment_infos WHERE pk IS NOT NULL GROUP BY pk
),
site AS (
    SELECT itempk AS site_id, min(p_name) AS site_name
    FROM sites WHERE itempk IS NOT NULL GROUP BY itempk
),
user_version AS (
    SELECT pk,
        CASE WHEN strftime(TRY_CAST(createdts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = createdts
            THEN TRY_CAST(createdts AS TIMESTAMP) END AS created_ts,
        CASE WHEN strftime(TRY_CAST(modifiedts AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = modifiedts
            THEN TRY_CAST(modifiedts AS TIMESTAMP) END AS modified_ts,
        createdts, modifiedts, p_uid
    FROM shop_users
),
shopper AS (
    SELECT pk AS user_id, p_uid AS uid
    FROM user_version
    WHERE pk IS NOT NULL AND created_ts IS NOT NULL AND modified_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pk ORDER BY modified_ts DESC, created_ts, p_uid) = 1
),
cart_line AS (
    SELECT cart_id, cart.created_ts, user_id, entry_id, product_id, quantity, entry_total
    FROM entry JOIN cart USING (cart_id)
),
located_cart AS (
    SELECT cart.*, postal_code, state_code
    FROM cart LEFT JOIN address USING (address_id) LEFT JOIN state USING (region_id)
),
member_cart AS (
    SELECT * FROM cart
    WHERE user_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM shop_users WHERE pk = user_id AND p_uid = 'anonymous')
),
basket AS (
    SELECT DISTINCT cart_id, product_id
    FROM entry WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
),
product_support AS (SELECT product_id, count(*) AS carts FROM basket GROUP BY product_id),
product_pair AS (
    SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS cart_count,
        min(first.carts) AS carts1, min(second.carts) AS carts2
    FROM basket a
    JOIN basket b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
    JOIN product_support first ON first.product_id = a.product_id
    JOIN product_support AS second ON second.product_id = b.product_id
    GROUP BY 1, 2
),
cart_fields AS (
    SELECT cart_id, price, [
        cart_id::VARCHAR, strftime(created_ts, '%Y-%m-%d %H:%M:%S'), round(cart_total, 2)::VARCHAR,
        guid, payment_mode_id::VARCHAR, status_info, cart_name, cart_code::VARCHAR,
        total_quantity::VARCHAR, count_entries::VARCHAR] AS fields
    FROM cart LEFT JOIN (
        SELECT cart_id, sum(quantity) AS total_quantity, count(*) AS count_entries
        FROM entry GROUP BY cart_id) USING (cart_id)
),
entry_fields AS (
    SELECT cart_id, entry_id,
        [product_id::VARCHAR, quantity::VARCHAR, round(entry_total, 2)::VARCHAR] AS fields
    FROM cart_line
),
counted_match AS (
    SELECT *,
        CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END
            AS home_points,
        CASE WHEN home_goals < away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END
            AS away_points
    FROM league_matches
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY batch_no, home_id, away_id, home_goals, away_goals) = 1
),
game AS (
    SELECT match_id, home_id AS team_id, away_id AS opponent_id, home_goals AS scored,
        away_goals AS conceded, home_points AS points, away_points AS opponent_points
    FROM counted_match
    UNION ALL
    SELECT match_id, away_id, home_id, away_goals, home_goals, away_points, home_points
    FROM counted_match
),
payment AS (
    SELECT payment_id, buyer, seller,
        CASE WHEN TRY_CAST(paid_on AS DATE)::VARCHAR = paid_on THEN TRY_CAST(paid_on AS DATE) END
            AS paid_on,
        TRY_CAST(amount::DOUBLE::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM payments
),
ledger AS (
    SELECT *, row_number() OVER in_order AS payment_no,
        (sum(amount) OVER in_order)::DECIMAL(18, 2) AS running_total
    FROM payment
    WINDOW in_order AS (PARTITION BY seller ORDER BY paid_on NULLS FIRST, payment_id)
),
best_payments AS (
    SELECT seller, max(total)::DECIMAL(18, 2) AS best_three,
        (min(place) FILTER (total >= 1024))::INTEGER AS transfers
    FROM (
        SELECT seller, row_number() OVER by_size AS place,
            sum(greatest(amount, 0)) OVER by_size AS total
        FROM payment
        WINDOW by_size AS (PARTITION BY seller ORDER BY amount DESC, payment_id))
    WHERE place <= 3
    GROUP BY seller
),
walk AS (
    WITH RECURSIVE step AS (
        SELECT employee_id, salary, employee_id AS reached, salary AS reached_salary,
            manager_id AS next_id, [employee_id] AS met
        FROM employees
        UNION ALL
        SELECT step.employee_id, step.salary, boss.employee_id, boss.salary,
            boss.manager_id, met || [boss.employee_id]
        FROM step JOIN employees boss ON boss.employee_id = step.next_id
        WHERE NOT list_contains(met, next_id))
    SELECT *, (len(met) - 1)::INTEGER AS depth FROM step
),
better_paid AS (
    SELECT employee_id, reached AS boss_id, depth, reached_salary AS boss_salary
    FROM walk
    WHERE depth > 0 AND reached_salary >= 2 * salary::BIGINT
)
