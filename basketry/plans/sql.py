"""Reference SQL for some jobs, written for DuckDB over the raw tables.

Each statement computes what its job returns, from views named after the
tables (``products``, ``users``, ``shop_requests``, ``account_requests``,
``catalog_feed``). The tests run them next to the Spark jobs and compare.
"""

COUNT_PRODUCTS = "SELECT count(*)::BIGINT AS total_products FROM products"

PRODUCT_CARDS = """
SELECT id, name, img, price, CASE WHEN rrp > 0 THEN rrp END AS rrp FROM products
"""

RECENT_PRODUCTS = """
SELECT (row_number() OVER (ORDER BY date_added DESC NULLS LAST, id DESC))::INTEGER AS rank,
       id, name, price, date_added
FROM products ORDER BY date_added DESC NULLS LAST, id DESC LIMIT 4
"""

CATALOG_PAGE_3 = """
SELECT (row_number() OVER (ORDER BY date_added DESC NULLS LAST, id DESC))::INTEGER AS slot,
       id, name, img, price
FROM (SELECT * FROM products ORDER BY date_added DESC NULLS LAST, id DESC LIMIT 4 OFFSET 8)
"""

CATALOG_PAGES = """
WITH ordered AS (
  SELECT id, row_number() OVER (ORDER BY date_added DESC NULLS LAST, id DESC) AS k,
         count(*) OVER () AS total
  FROM products
)
SELECT id, ((k - 1) // 4 + 1)::BIGINT AS page, (k - 4 * ((k - 1) // 4))::INTEGER AS slot,
       (k - 1) // 4 + 1 > 1 AS has_prev, total > ((k - 1) // 4 + 1) * 4 AS has_next
FROM ordered
"""

DUPLICATE_DELIVERY = """
WITH s AS (SELECT seq, count(*) AS n FROM shop_requests GROUP BY seq),
     a AS (SELECT seq, count(*) AS n FROM account_requests GROUP BY seq)
SELECT 'shop_requests' AS table_name, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_seq,
       (sum(n) - count(*))::BIGINT AS extra_rows, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_seqs FROM s
UNION ALL
SELECT 'account_requests', sum(n)::BIGINT, count(*)::BIGINT, (sum(n) - count(*))::BIGINT,
       count(*) FILTER (WHERE n > 1)::BIGINT FROM a
"""

HOURLY_REQUEST_VOLUME = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM shop_requests)
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, coalesce(query['page'], 'home') AS page,
       count(*)::BIGINT AS requests, count(DISTINCT session_id)::BIGINT AS sessions
FROM r GROUP BY ALL
"""

LATE_ARRIVALS = """
WITH s AS (SELECT DISTINCT ON (seq) 'shop_requests' AS table_name, ts, received_at FROM shop_requests),
     a AS (SELECT DISTINCT ON (seq) 'account_requests' AS table_name, ts, received_at FROM account_requests),
     r AS (SELECT * FROM s UNION ALL SELECT * FROM a)
SELECT table_name, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR)::BIGINT AS late,
       greatest(max(trunc((epoch_us(received_at) - epoch_us(ts)) / 1000000)), 0)::BIGINT AS max_delay_seconds
FROM r GROUP BY ALL
"""

DUPLICATE_USER_EMAILS = """
WITH k AS (SELECT lower(email) AS email_key, id, email FROM users),
     c AS (SELECT email_key, count(*)::BIGINT AS n_accounts FROM k GROUP BY email_key HAVING count(*) > 1)
SELECT email_key, id, email, n_accounts FROM k JOIN c USING (email_key)
"""

SHARED_TOKENS = """
SELECT token, count(*)::BIGINT AS n_users, min(id) AS min_id,
       count(*) FILTER (WHERE status = 1)::BIGINT AS n_verified
FROM users WHERE token IS NOT NULL AND token <> '' GROUP BY token HAVING count(*) >= 2
"""

SIGNIN_JUDGMENTS = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'signin'),
     v AS (SELECT lower(email) AS ek, password_digest AS pd, min(id) AS user_id
           FROM users WHERE status = 1 GROUP BY ALL)
SELECT r.session_id, r.seq, r.ts, v.user_id, v.user_id IS NOT NULL AS accepted
FROM r LEFT JOIN v ON lower(r.email) = v.ek AND r.password_digest = v.pd
"""

RESET_REQUESTS_RESOLVED = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'forgot'),
     u AS (SELECT lower(email) AS ek, arg_min(struct_pack(id := id, full_name := full_name, token := token), id) AS a
           FROM users GROUP BY lower(email))
SELECT r.session_id, r.seq, r.email, u.a.id IS NOT NULL AS found, u.a.id AS user_id, u.a.full_name AS full_name,
       u.a.token AS token
FROM r LEFT JOIN u ON lower(r.email) = u.ek
"""

USERS_AFTER_VERIFICATION = """
WITH t AS (SELECT DISTINCT token FROM account_requests
           WHERE op = 'verify' AND token IS NOT NULL AND token <> '')
SELECT id, full_name, email, password_digest,
       (CASE WHEN users.token IN (SELECT token FROM t) THEN 1 ELSE status END)::INTEGER AS status,
       token, photo
FROM users
"""

USERS_AFTER_RESETS = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'reset'),
     v AS (SELECT token, arg_max(password_digest, seq) AS digest FROM r
           WHERE password_digest = confirm_digest AND token IS NOT NULL AND token <> '' GROUP BY token)
SELECT id, full_name, email, coalesce(v.digest, users.password_digest) AS password_digest, status,
       users.token, photo
FROM users LEFT JOIN v ON users.token = v.token
"""

FEED_ENTRIES = """
SELECT feed_id, source, fetched_at, (u.pos)::INTEGER AS position, u.e.id AS id, u.e.title AS title,
       u.e.image AS image, u.e.price AS price, u.e.category AS category
FROM catalog_feed,
     LATERAL (SELECT unnest(products) AS e, generate_subscripts(products, 1) AS pos) AS u
"""

_WINNERS = """
WITH e AS (
  SELECT f.feed_id, f.fetched_at, u.pos, u.e.id AS id, u.e.title AS title, u.e.image AS image,
         u.e.price AS price, u.e.category AS category
  FROM catalog_feed f,
       LATERAL (SELECT unnest(f.products) AS e, generate_subscripts(f.products, 1) AS pos) AS u
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, feed_id DESC, pos DESC) AS rk
  FROM e WHERE id IS NOT NULL
)
"""

PRODUCTS_AFTER_FEED_MERGE = (
    _WINNERS
    + """
SELECT p.id,
       CASE WHEN w.title IS NOT NULL AND regexp_matches(w.title, '^\\s*$') = false THEN w.title ELSE p.name END
         AS name,
       p.description, coalesce(w.price, p.price) AS price, p.rrp, p.stock, coalesce(w.image, p.img) AS img,
       p.date_added
FROM products p LEFT JOIN (SELECT * FROM w WHERE rk = 1) w ON p.id = w.id
"""
)

FEED_PRICE_DRIFT = (
    _WINNERS
    + """
SELECT p.id, p.price AS catalog_price, w.price AS feed_price, (w.price - p.price)::DECIMAL(13, 2) AS change,
       w.feed_id
FROM products p JOIN (SELECT * FROM w WHERE rk = 1) w ON p.id = w.id
WHERE w.price IS NOT NULL AND w.price <> p.price
"""
)

DUPLICATE_FEEDS = """
WITH f AS (
  SELECT feed_id, source, products,
         first_value(feed_id) OVER (PARTITION BY products ORDER BY fetched_at, feed_id) AS original_feed_id
  FROM catalog_feed
)
SELECT feed_id, source, original_feed_id FROM f WHERE feed_id <> original_feed_id
"""

_NUMERIC = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$'"


def _numeric_value(text: str) -> str:
    """DuckDB expression: the double value of a numeric request text, else null."""
    return (
        f"CASE WHEN regexp_matches({text}, {_NUMERIC}) "
        f"THEN TRY_CAST(regexp_replace({text}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


LOOKUP_PRODUCTS = f"""
WITH r AS (SELECT DISTINCT ON (seq) session_id, seq, query['id'] AS requested FROM shop_requests
           WHERE query['page'] = 'product'),
     v AS (SELECT *, {_numeric_value('requested')} AS value FROM r)
SELECT v.session_id, v.seq, v.requested, p.id IS NOT NULL AS found, p.id, p.name, p.price
FROM v LEFT JOIN products p ON v.value = floor(v.value) AND p.id = TRY_CAST(v.value AS BIGINT)
"""

REJECTED_ADDS = f"""
WITH r AS (SELECT DISTINCT ON (seq) session_id, form['product_id'] AS pid, form['quantity'] AS qty
           FROM shop_requests
           WHERE query['page'] = 'cart' AND map_contains(form, 'product_id') AND map_contains(form, 'quantity')),
     v AS (SELECT session_id, {_numeric_value('pid')} AS pv, {_numeric_value('qty')} AS qv FROM r),
     o AS (SELECT session_id,
                  CASE WHEN pv IS NULL OR qv IS NULL THEN 'not_numeric'
                       WHEN pv <> floor(pv) OR TRY_CAST(pv AS BIGINT) NOT IN (SELECT id FROM products)
                         THEN 'unknown_product'
                       WHEN trunc(qv) <= 0 THEN 'non_positive'
                       ELSE 'accepted' END AS outcome
           FROM v)
SELECT outcome, count(*)::BIGINT AS n_requests, count(DISTINCT session_id)::BIGINT AS n_sessions
FROM o GROUP BY outcome
"""

SIGNIN_REFUSAL_REASONS = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'signin'),
     j AS (
       SELECT r.session_id,
              EXISTS (SELECT 1 FROM users u WHERE lower(u.email) = lower(r.email) AND u.password_digest = r.password_digest
                      AND u.status = 1) AS accepted,
              EXISTS (SELECT 1 FROM users u WHERE lower(u.email) = lower(r.email)) AS known,
              EXISTS (SELECT 1 FROM users u WHERE lower(u.email) = lower(r.email)
                      AND u.password_digest = r.password_digest) AS right_password
       FROM r)
SELECT CASE WHEN accepted THEN 'accepted' WHEN NOT known THEN 'unknown_email'
            WHEN NOT right_password THEN 'wrong_password' ELSE 'unverified' END AS reason,
       count(*)::BIGINT AS n_requests, count(DISTINCT session_id)::BIGINT AS n_sessions
FROM j GROUP BY 1
"""

FAILED_SIGNIN_SESSIONS = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'signin'),
     v AS (SELECT lower(email) AS ek, password_digest AS pd, min(id) AS user_id
           FROM users WHERE status = 1 GROUP BY ALL),
     j AS (SELECT r.*, v.user_id FROM r LEFT JOIN v ON lower(r.email) = v.ek AND r.password_digest = v.pd)
SELECT session_id, count(*)::BIGINT AS attempts, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS refused,
       count(DISTINCT lower(email))::BIGINT AS distinct_emails, min(ts) AS first_ts, max(ts) AS last_ts
FROM j GROUP BY session_id HAVING count(*) FILTER (WHERE user_id IS NULL) >= 20
"""

FEED_QUALITY = """
WITH e AS (SELECT f.feed_id, u.e AS e FROM catalog_feed f, LATERAL (SELECT unnest(f.products) AS e) AS u)
SELECT f.feed_id,
       coalesce(len(f.products), 0)::BIGINT AS n_entries,
       (SELECT count(*) FROM e WHERE e.feed_id = f.feed_id AND (e.e.title IS NULL OR regexp_matches(e.e.title, '^\\s*$')))::BIGINT
         AS empty_titles,
       (SELECT count(*) FROM e WHERE e.feed_id = f.feed_id AND e.e.price IS NULL)::BIGINT AS null_prices,
       (SELECT count(*) FROM e WHERE e.feed_id = f.feed_id AND e.e.image IS NULL)::BIGINT AS null_images,
       (SELECT count(*) FROM e WHERE e.feed_id = f.feed_id
          AND (e.e.id IS NULL OR e.e.id NOT IN (SELECT id FROM products)))::BIGINT AS unknown_ids,
       (SELECT count(e.e.id) - count(DISTINCT e.e.id) FROM e WHERE e.feed_id = f.feed_id)::BIGINT AS repeated_ids
FROM catalog_feed f
"""

CATALOG_PRICE_BY_CATEGORY = (
    _WINNERS
    + """
SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, count(*)::BIGINT AS n_products,
       min(price) AS min_price, max(price) AS max_price, avg(price::DOUBLE) AS avg_price
FROM w WHERE rk = 1 GROUP BY 1
"""
)

USERS_AFTER_SIGNUPS = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'signup'),
     ok AS (SELECT *, password_digest IS NOT NULL AND confirm_digest IS NOT NULL
                      AND password_digest = confirm_digest AS matched FROM r),
     firsts AS (SELECT lower(email) AS ek, min(seq) AS first_seq FROM ok WHERE matched AND email IS NOT NULL GROUP BY 1),
     created AS (
       SELECT ok.* FROM ok LEFT JOIN firsts ON lower(ok.email) = firsts.ek
       WHERE matched AND (email IS NULL OR (seq = first_seq AND lower(email) NOT IN (SELECT lower(email) FROM users)))
     )
SELECT id, full_name, email, password_digest, status, token, photo FROM users
UNION ALL
SELECT seq, full_name, email, password_digest, 0, token, NULL FROM created
"""

# Per address with a refused sign-up: attempts, refusals by reason, refusals
# before the creating request, that request, and whether a user held it first.
REPEATED_SIGNUP_ATTEMPTS = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'signup'),
     j AS (SELECT seq, lower(email) AS address,
                  NOT coalesce(password_digest = confirm_digest, false) AS mismatched
           FROM r WHERE email IS NOT NULL),
     held AS (SELECT DISTINCT lower(email) AS address FROM users WHERE email IS NOT NULL),
     firsts AS (SELECT address, min(seq) AS first_seq FROM j WHERE NOT mismatched GROUP BY 1),
     o AS (
       SELECT j.address, j.seq, h.address IS NOT NULL AS registered_before,
              CASE WHEN j.mismatched THEN 'password_mismatch'
                   WHEN h.address IS NOT NULL OR j.seq <> f.first_seq THEN 'email_exists'
                   ELSE 'created' END AS outcome
       FROM j LEFT JOIN firsts f USING (address) LEFT JOIN held h USING (address)
     ),
     made AS (SELECT address, min(seq) AS created_seq FROM o WHERE outcome = 'created' GROUP BY 1)
SELECT o.address,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE outcome = 'password_mismatch')::BIGINT AS mismatched,
       count(*) FILTER (WHERE outcome = 'email_exists')::BIGINT AS taken,
       count(*) FILTER (WHERE outcome <> 'created' AND (m.created_seq IS NULL OR o.seq < m.created_seq))::BIGINT
         AS refused_before_created,
       any_value(m.created_seq) AS created_seq,
       bool_or(registered_before) AS registered_before
FROM o LEFT JOIN made m USING (address)
GROUP BY o.address
HAVING count(*) FILTER (WHERE outcome <> 'created') > 0
"""

USERS_AFTER_PROFILE_EDITS = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'profile'),
     ok AS (SELECT * FROM r WHERE password_digest IS NOT NULL AND confirm_digest IS NOT NULL
              AND password_digest = confirm_digest AND coalesce(photo_size, 0) <= 5242880
              AND user_id IN (SELECT id FROM users)),
     last AS (SELECT user_id,
                     arg_max(struct_pack(name := full_name, digest := password_digest,
                                         photo := seq::VARCHAR || '_' || coalesce(photo_name, '')), seq) AS e
              FROM ok GROUP BY user_id)
SELECT u.id,
       CASE WHEN last.user_id IS NULL THEN u.full_name ELSE last.e.name END AS full_name,
       u.email,
       CASE WHEN last.user_id IS NULL THEN u.password_digest ELSE last.e.digest END AS password_digest,
       u.status, u.token,
       CASE WHEN last.user_id IS NULL THEN u.photo ELSE last.e.photo END AS photo
FROM users u LEFT JOIN last ON u.id = last.user_id
"""

PRODUCTS_AS_LOADED = "SELECT id, name, description, price, rrp, stock, img, date_added FROM products"

USERS_AS_LOADED = "SELECT id, full_name, email, password_digest, status, token, photo FROM users"

CLEAN_ACCOUNT_REQUESTS = """
SELECT DISTINCT ON (seq) session_id, seq, ts, received_at, op, user_id, full_name, email, password_digest,
       confirm_digest, token, photo_name, photo_size
FROM account_requests
WHERE op IN ('signup', 'signin', 'verify', 'forgot', 'reset', 'profile', 'logout')
"""

CLEAN_SHOP_REQUESTS = """
SELECT DISTINCT ON (seq) session_id, seq, ts, received_at, method, query, form,
       coalesce(query['page'], 'home') AS page, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
FROM shop_requests
"""
