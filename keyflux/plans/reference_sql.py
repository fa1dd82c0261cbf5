"""Reference SQL for jobs whose result plain SQL can state, run by DuckDB in the tests.

Each constant states, over the tables registered as views under their own
names, what the job of the same name returns.  They are written the naive
way (whole-key windows, correlated counts), independently of how the
Spark jobs compute the same result.
"""

# Spark's 1-based running count per user in arrival order.
PAGE_VIEW_RUNNING_COUNT = """
SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY view_id) AS views, view_id, url
FROM page_views WHERE user_name IS NOT NULL
"""

# Floor of the cumulative mean event time at every fifth view of a user.
CLICK_TIME_AVERAGE_EVERY_FIVE = """
WITH r AS (
  SELECT user_name, view_id,
         row_number() OVER w AS n,
         sum(event_ms::HUGEINT) OVER w AS s
  FROM page_views WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY view_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_name, n, view_id, CAST(floor(s / n) AS BIGINT) AS avg_event_ms FROM r WHERE n % 5 = 0
"""

# Views per url and 10-second window of event time.
URL_VIEWS_PER_WINDOW = """
SELECT url, make_timestamp((event_ms // 10000 * 10000) * 1000) AS window_start,
       make_timestamp((event_ms // 10000 * 10000 + 10000) * 1000) AS window_end, count(*) AS views
FROM page_views WHERE url IS NOT NULL GROUP BY ALL
"""

# Views per url in 10-second windows sliding every 5 seconds: each view counts in two windows.
SLIDING_URL_VIEWS = """
SELECT url, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       count(*) AS views
FROM (SELECT url, unnest([event_ms // 5000 * 5000, event_ms // 5000 * 5000 - 5000]) AS s
      FROM page_views WHERE url IS NOT NULL)
GROUP BY ALL
"""

# Window counts with late re-firings: rows arriving after the greatest earlier event time passed the window end.
URL_VIEWS_WITH_LATE_REFIRES = """
WITH m AS (
  SELECT *, max(event_ms) OVER (ORDER BY view_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM page_views),
g AS (
  SELECT url, event_ms - event_ms % 10000 AS s,
         CASE WHEN mb >= event_ms - event_ms % 10000 + 10000 THEN mb END AS mark, count(*) AS views
  FROM m WHERE url IS NOT NULL GROUP BY ALL)
SELECT url, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       CAST(dense_rank() OVER (PARTITION BY url, s ORDER BY mark NULLS FIRST) - 1 AS INTEGER) AS firing, views
FROM g
"""

# Every left row with every right row of an equal non-null key.
TWO_STREAM_HISTORY_JOIN = """
SELECT l.join_key, l.row_id AS left_row_id, l.event_ms AS left_event_ms,
       r.row_id AS right_row_id, r.event_ms AS right_event_ms
FROM left_events l JOIN right_events r ON l.join_key = r.join_key
"""

# Key pairs no more than ten minutes apart.
TWO_STREAM_JOIN_TIME_BOUNDED = """
SELECT l.join_key, l.row_id AS left_row_id, l.event_ms AS left_event_ms,
       r.row_id AS right_row_id, r.event_ms AS right_event_ms
FROM left_events l JOIN right_events r ON l.join_key = r.join_key AND abs(l.event_ms - r.event_ms) <= 600000
"""

# Consecutive action pairs equal to the rule in force (latest valid_from, then largest rule_id).
ACTION_PATTERN_ALERTS = """
WITH a AS (
  SELECT user_id, action_id, action, action_ts,
         lag(action_id) OVER w AS prev_action_id, lag(action) OVER w AS prev_action
  FROM user_actions WINDOW w AS (PARTITION BY user_id ORDER BY action_id)),
f AS (
  SELECT a.action_id,
         arg_max(r.rule_id, epoch_us(r.valid_from)::HUGEINT * 1000000000 + r.rule_id) AS rid
  FROM a JOIN action_rules r ON r.valid_from <= a.action_ts GROUP BY a.action_id)
SELECT a.user_id, a.action_id, a.prev_action_id, r.rule_id, r.action1, r.action2
FROM a JOIN f USING (action_id) JOIN action_rules r ON r.rule_id = f.rid
WHERE a.prev_action_id IS NOT NULL AND a.prev_action = r.action1 AND a.action = r.action2
"""

# Full chunks of ten rows per user.
BUFFERED_CHUNK_WRITER = """
WITH p AS (
  SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY view_id) AS pos,
         count(*) OVER (PARTITION BY user_name) AS c, view_id, url, event_ms
  FROM page_views WHERE user_name IS NOT NULL)
SELECT user_name, pos, (pos - 1) // 10 AS chunk_no, view_id, url, event_ms FROM p WHERE pos <= c - c % 10
"""

_TOKENS = """
WITH t AS (
  SELECT line_id,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
tok AS (
  SELECT line_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, unnest(toks) AS token FROM t)
"""

# Final count of every space-separated token.
BATCH_WORD_COUNT = _TOKENS + "SELECT token AS word, count(*) AS count FROM tok GROUP BY token"

# Each token with its position.
TOKENIZE_LINES = _TOKENS + "SELECT line_id, pos, token FROM tok"

# Running count of each word in line and position order.
RUNNING_WORD_COUNT = _TOKENS + """
SELECT line_id, pos, token AS word, row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS count FROM tok
"""

# Last page per user by arrival.
LATEST_URL_PER_USER = """
SELECT user_name, view_id, url, event_ms FROM page_views WHERE user_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY view_id DESC) = 1
"""

# Latest page per user in partition 0.
GATHER_SINGLE_PARTITION = """
SELECT user_name, view_id, url, 0 AS partition_id FROM page_views WHERE user_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY view_id DESC) = 1
"""

# Views behind the greatest earlier event time.
LATE_PAGE_VIEWS = """
SELECT view_id, user_name, url, event_ms, mb AS max_before_ms, mb - event_ms AS lag_ms FROM (
  SELECT *, max(event_ms) OVER (ORDER BY view_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM page_views) WHERE event_ms < mb
"""

# Each view with its event time.
EVENT_TIME_ASSIGN = """
SELECT view_id, user_name, url, event_ms, make_timestamp(event_ms * 1000) AS event_time FROM page_views
"""

# Click rows with running counts and hourly tick rows with cumulative counts.
PERIODIC_PAGE_VIEW_REPORT = """
WITH v AS (SELECT * FROM page_views WHERE user_name IS NOT NULL),
u AS (SELECT max(event_ms) AS u FROM page_views),
f AS (SELECT user_name, arg_min(event_ms, view_id) AS f FROM v GROUP BY user_name),
ticks AS (
  SELECT user_name, f + k * 3600000 AS at_ms FROM (
    SELECT user_name, f, unnest(generate_series(1, (u.u - f) // 3600000)) AS k FROM f, u))
SELECT 'tick' AS kind, t.user_name, t.at_ms, count(v.view_id) AS views, NULL::BIGINT AS view_id
FROM ticks t LEFT JOIN v ON v.user_name = t.user_name AND v.event_ms <= t.at_ms
GROUP BY t.user_name, t.at_ms
UNION ALL
SELECT 'click', user_name, event_ms, row_number() OVER (PARTITION BY user_name ORDER BY view_id), view_id FROM v
"""

# text_lines as read back from text files: a trailing carriage return ends the line.
READ_TEXT_LINES = """
SELECT file_name, CAST(line_no AS BIGINT) AS line_no, regexp_replace(value, '\\r$', '') AS value FROM text_lines
"""

# Visits of each user, separated by more than half an hour without a view.
USER_VIEW_SESSIONS = """
WITH v AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS starts
           FROM page_views WHERE user_name IS NOT NULL WINDOW w AS (PARTITION BY user_name ORDER BY event_ms, view_id)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY event_ms, view_id
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM
      (SELECT user_name, event_ms, view_id, url, max(starts) OVER (PARTITION BY user_name, event_ms, view_id)
              / count(*) OVER (PARTITION BY user_name, event_ms, view_id) AS starts FROM v)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_name, round(visit) ORDER BY event_ms, view_id) AS a,
             row_number() OVER (PARTITION BY user_name, round(visit) ORDER BY event_ms DESC, view_id DESC) AS z FROM s)
SELECT user_name, make_timestamp(min(event_ms) * 1000) AS session_start, make_timestamp(max(event_ms) * 1000) AS session_end,
       count(*) AS views, max(url) FILTER (a = 1) AS entry_url, max(url) FILTER (z = 1) AS exit_url
FROM r GROUP BY user_name, round(visit)
"""

# Every row of both feeds with its number of partners in the other.
FEED_RECONCILIATION = """
SELECT 'left' AS feed, row_id, join_key, event_ms,
       (SELECT count(*) FROM right_events r WHERE r.join_key = l.join_key) AS partners FROM left_events l
UNION ALL
SELECT 'right', row_id, join_key, event_ms, (SELECT count(*) FROM left_events l WHERE l.join_key = r.join_key) FROM right_events r
"""

# The ten most viewed urls of each day, ties included.
DAILY_TOP_PAGES = """
SELECT * FROM (SELECT day, rank() OVER (PARTITION BY day ORDER BY views DESC) AS place, url, views FROM (
    SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, url, count(*) AS views
    FROM page_views WHERE url IS NOT NULL GROUP BY 1, 2)) WHERE place <= 10
"""

# For every page, how often each other page follows within half an hour, and how often none does.
PAGE_TRANSITIONS = """
WITH v AS (SELECT DISTINCT view_id, user_name, url, event_ms FROM page_views WHERE user_name IS NOT NULL AND url IS NOT NULL),
n AS (SELECT url, lead(url) OVER w AS next_url, lead(event_ms) OVER w - event_ms AS gap FROM v
      WINDOW w AS (PARTITION BY user_name ORDER BY event_ms, view_id)),
m AS (SELECT url AS from_url, CASE WHEN gap <= 1800000 THEN next_url END AS to_url, count(*) AS moves FROM n GROUP BY ALL)
SELECT from_url, to_url, moves, moves / sum(moves) OVER (PARTITION BY from_url) AS share FROM m
"""

# Of the users first seen on a day, how many come back on each later day.
VISITOR_RETENTION = """
WITH v AS (SELECT DISTINCT user_name, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day FROM page_views WHERE user_name IS NOT NULL),
f AS (SELECT user_name, min(day) AS first_day FROM v GROUP BY user_name),
c AS (SELECT first_day, count(*) AS cohort_users FROM f GROUP BY first_day),
n AS (SELECT first_day, cohort_users, unnest(range(0, (SELECT max(day) FROM v) - first_day + 1)) AS days_after FROM c)
SELECT first_day, days_after, cohort_users, count(v.day) AS active_users, count(v.day) / cohort_users AS retention
FROM n JOIN f USING (first_day) LEFT JOIN v ON v.user_name = f.user_name AND v.day = first_day + CAST(days_after AS INTEGER)
GROUP BY first_day, days_after, cohort_users
"""

# Logins of each day that go on to a view, a cart and a payment, in this order and within a day.
PURCHASE_FUNNEL = """
WITH a AS (SELECT user_id, action, action_ts AS t, {'at': action_ts, 'id': action_id} AS place FROM user_actions),
s1 AS (SELECT user_id, t AS login_at, place AS login, place FROM a WHERE action = 'login'),
s2 AS (SELECT s.user_id, login_at, login, min(a.place) AS place FROM s1 s JOIN a ON a.user_id = s.user_id
       AND a.action = 'view' AND a.place > s.place AND a.t <= login_at + INTERVAL 1 DAY GROUP BY ALL),
s3 AS (SELECT s.user_id, login_at, login, min(a.place) AS place FROM s2 s JOIN a ON a.user_id = s.user_id
       AND a.action = 'cart' AND a.place > s.place AND a.t <= login_at + INTERVAL 1 DAY GROUP BY ALL),
s4 AS (SELECT s.user_id, login_at, login, min(a.place) AS place FROM s3 s JOIN a ON a.user_id = s.user_id
       AND a.action = 'pay' AND a.place > s.place AND a.t <= login_at + INTERVAL 1 DAY GROUP BY ALL),
r AS (SELECT 1 AS step, * FROM s1 UNION ALL SELECT 2, * FROM s2 UNION ALL SELECT 3, * FROM s3 UNION ALL SELECT 4, * FROM s4),
n AS (SELECT DISTINCT CAST(login_at AS DATE) AS day, k.step, k.action FROM s1,
      (VALUES (1, 'login'), (2, 'view'), (3, 'cart'), (4, 'pay')) k(step, action))
SELECT n.day, n.step, n.action, count(r.login) AS logins, count(DISTINCT r.user_id) AS users
FROM n LEFT JOIN r ON r.step = n.step AND CAST(r.login_at AS DATE) = n.day GROUP BY ALL
"""

BY_JOB = {
    "visitor_retention": VISITOR_RETENTION,
    "purchase_funnel": PURCHASE_FUNNEL,
    "page_transitions": PAGE_TRANSITIONS,
    "user_view_sessions": USER_VIEW_SESSIONS,
    "feed_reconciliation": FEED_RECONCILIATION,
    "daily_top_pages": DAILY_TOP_PAGES,
    "page_view_running_count": PAGE_VIEW_RUNNING_COUNT,
    "click_time_average_every_five": CLICK_TIME_AVERAGE_EVERY_FIVE,
    "url_views_per_window": URL_VIEWS_PER_WINDOW,
    "url_views_with_late_refires": URL_VIEWS_WITH_LATE_REFIRES,
    "sliding_url_views": SLIDING_URL_VIEWS,
    "two_stream_history_join": TWO_STREAM_HISTORY_JOIN,
    "two_stream_join_time_bounded": TWO_STREAM_JOIN_TIME_BOUNDED,
    "action_pattern_alerts": ACTION_PATTERN_ALERTS,
    "buffered_chunk_writer": BUFFERED_CHUNK_WRITER,
    "batch_word_count": BATCH_WORD_COUNT,
    "tokenize_lines": TOKENIZE_LINES,
    "running_word_count": RUNNING_WORD_COUNT,
    "latest_url_per_user": LATEST_URL_PER_USER,
    "gather_single_partition": GATHER_SINGLE_PARTITION,
    "late_page_views": LATE_PAGE_VIEWS,
    "event_time_assign": EVENT_TIME_ASSIGN,
    "periodic_page_view_report": PERIODIC_PAGE_VIEW_REPORT,
    "read_text_lines": READ_TEXT_LINES,
}


# The statements below read a view `readings` (msg_id, broker_ts, sensor_id, reading_time, num) of the valid
# readings, since parsing loose JSON is not something plain SQL states.

_POSITIONS = """
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY msg_id) AS n FROM readings)
"""

# Smallest reading per sensor and 15-second window of arrival time; the smaller msg_id wins ties.
TUMBLING_MIN_READING = """
SELECT sensor_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 15000) * 1000) AS window_end,
       arg_min(msg_id, num::HUGEINT * 10000000000000 + msg_id) AS msg_id,
       arg_min(reading_time, num::HUGEINT * 10000000000000 + msg_id) AS reading_time, min(num) AS num
FROM (SELECT *, epoch_ms(broker_ts) - epoch_ms(broker_ts) % 15000 AS s FROM readings) GROUP BY sensor_id, s
"""

# The same with windows starting 5 seconds past each 15-second mark.
OFFSET_TUMBLING_MIN_READING = TUMBLING_MIN_READING.replace(
    "epoch_ms(broker_ts) - epoch_ms(broker_ts) % 15000", "epoch_ms(broker_ts) - (epoch_ms(broker_ts) - 5000) % 15000")

# Smallest reading of each complete block of five positions.
COUNT_WINDOW_MIN_READING = _POSITIONS + """
SELECT sensor_id, (n - 1) // 5 AS block_no, arg_min(msg_id, num::HUGEINT * 10000000000 + n) AS msg_id,
       arg_min(reading_time, num::HUGEINT * 10000000000 + n) AS reading_time, min(num) AS num
FROM p GROUP BY sensor_id, (n - 1) // 5 HAVING count(*) = 5
"""

# At every even position, the smallest of the last ten readings.
SLIDING_COUNT_WINDOW_MIN_READING = _POSITIONS + """
SELECT a.sensor_id, a.n, arg_min(b.msg_id, b.num::HUGEINT * 10000000000 + b.n) AS msg_id,
       arg_min(b.reading_time, b.num::HUGEINT * 10000000000 + b.n) AS reading_time, min(b.num) AS num
FROM p a JOIN p b ON a.sensor_id = b.sensor_id AND b.n BETWEEN a.n - 9 AND a.n
WHERE a.n % 2 = 0 GROUP BY a.sensor_id, a.n
"""

# Running maximum of num per sensor beside each reading's own id and time.
RUNNING_MAX_LATEST_BY_SENSOR = _POSITIONS + """
SELECT sensor_id, n, msg_id, reading_time, max(num) OVER (PARTITION BY sensor_id ORDER BY n) AS max_num FROM p
"""

# Running best reading per sensor; the earliest position wins ties.
RUNNING_MAX_ROW_BY_SENSOR = _POSITIONS + """
SELECT a.sensor_id, a.n, a.msg_id,
       arg_max(b.msg_id, b.num::HUGEINT * 10000000000 - b.n) AS best_msg_id,
       arg_max(b.reading_time, b.num::HUGEINT * 10000000000 - b.n) AS best_time, max(b.num) AS best_num
FROM p a JOIN p b ON a.sensor_id = b.sensor_id AND b.n <= a.n GROUP BY a.sensor_id, a.n, a.msg_id
"""

OVER_READINGS = {
    "tumbling_min_reading": TUMBLING_MIN_READING,
    "offset_tumbling_min_reading": OFFSET_TUMBLING_MIN_READING,
    "count_window_min_reading": COUNT_WINDOW_MIN_READING,
    "sliding_count_window_min_reading": SLIDING_COUNT_WINDOW_MIN_READING,
    "running_max_latest_by_sensor": RUNNING_MAX_LATEST_BY_SENSOR,
    "running_max_row_by_sensor": RUNNING_MAX_ROW_BY_SENSOR,
}
