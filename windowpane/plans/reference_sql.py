"""Reference SQL (DuckDB dialect) for the batch jobs in ``runs``.

Each constant states, over the input tables registered as views under
their own names, what one job returns.  Tests run them with DuckDB and
compare the multiset of rows with the Spark job's result.  Times are
returned as UTC timestamps without zone.

Payload acceptance is restated here independently of Spark's JSON reader:
DuckDB's strict UTF-8 decoding and JSON validation decide the reason, and
a repeated key's last value is taken by position from the key list.
"""

# Messages of review_log with their decoded text, parse outcome, url and review.
PARSED_REVIEWS_CTE = r"""
WITH msg AS (
  SELECT message_id, topic,
         publish_time AT TIME ZONE 'UTC' AS publish_time,
         pull_time AT TIME ZONE 'UTC' AS pull_time,
         ordering_key, value, try(decode(value)) AS txt
  FROM review_log
),
shaped AS (
  SELECT *,
         CASE WHEN txt IS NULL THEN 'bad_utf8'
              WHEN NOT coalesce(json_valid(txt), false) THEN 'bad_json'
              WHEN json_type(txt::JSON) <> 'OBJECT' THEN 'bad_json'
         END AS shape_error
  FROM msg
),
keyed AS (
  SELECT *,
         CASE WHEN shape_error IS NULL THEN json_keys(txt::JSON) END AS keys,
         CASE WHEN shape_error IS NULL THEN txt::JSON -> '$.*' END AS vals
  FROM shaped
),
last_values AS (
  SELECT *,
         CASE WHEN list_contains(keys, 'url')
              THEN vals[len(keys) - list_position(list_reverse(keys), 'url') + 1] END AS url_json,
         CASE WHEN list_contains(keys, 'review')
              THEN vals[len(keys) - list_position(list_reverse(keys), 'review') + 1] END AS review_json
  FROM keyed
),
parsed AS (
  SELECT *,
         CASE WHEN shape_error IS NOT NULL THEN shape_error
              WHEN url_json IS NULL THEN 'missing_url'
              WHEN review_json IS NULL THEN 'missing_review'
              WHEN json_type(url_json) NOT IN ('VARCHAR', 'NULL') THEN 'bad_url_type'
         END AS error
  FROM last_values
),
reviews AS (
  SELECT message_id, topic, publish_time, pull_time, ordering_key, value, txt, error,
         CASE WHEN error IS NULL AND json_type(url_json) = 'VARCHAR' THEN url_json ->> '$' END AS url,
         CASE WHEN error IS NULL AND json_type(review_json) = 'VARCHAR' THEN review_json ->> '$' END AS review
  FROM parsed
),
accepted AS (
  SELECT *,
         CASE WHEN review = 'positive' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS score,
         date_trunc('second', pull_time) AS processing_time,
         make_timestamp(epoch_us(publish_time) // 60000000 * 60000000) AS window_start,
         make_timestamp(epoch_us(publish_time) // 60000000 * 60000000 + 60000000) AS window_end
  FROM reviews WHERE error IS NULL
)
"""

DECODED_PAYLOADS_SQL = r"""
SELECT message_id, publish_time AT TIME ZONE 'UTC' AS publish_time,
       try(decode(value)) AS text,
       CASE WHEN try(decode(value)) IS NULL THEN 'bad_utf8' END AS error
FROM review_log
"""

PARSED_REVIEWS_SQL = PARSED_REVIEWS_CTE + """
SELECT message_id, publish_time, url, review, error FROM reviews
"""

SCORED_REVIEWS_SQL = PARSED_REVIEWS_CTE + """
SELECT message_id, publish_time, url, score FROM accepted
"""

PROCESSING_TIMES_SQL = PARSED_REVIEWS_CTE + """
SELECT message_id, publish_time, pull_time, processing_time FROM accepted
"""

REVIEW_WINDOWS_SQL = PARSED_REVIEWS_CTE + """
SELECT message_id, url, publish_time, window_start, window_end FROM accepted
"""

_WINDOW_STATS = """
SELECT window_start, window_end, url, count(*) AS num_reviews, avg(score) AS score,
       min(processing_time) AS first_date, max(processing_time) AS last_date
FROM accepted GROUP BY window_start, window_end, url
"""

WINDOW_STATS_SQL = PARSED_REVIEWS_CTE + _WINDOW_STATS

REVIEW_STATS_SQL = PARSED_REVIEWS_CTE + f"""
SELECT url, num_reviews, score, first_date, last_date FROM ({_WINDOW_STATS})
"""

WINDOW_REVIEW_COUNTS_SQL = PARSED_REVIEWS_CTE + f"""
SELECT window_start, url, num_reviews FROM ({_WINDOW_STATS})
"""

WINDOW_POSITIVE_SHARES_SQL = PARSED_REVIEWS_CTE + f"""
SELECT window_start, url, score FROM ({_WINDOW_STATS})
"""

WINDOW_FIRST_LAST_SEEN_SQL = PARSED_REVIEWS_CTE + f"""
SELECT window_start, url, first_date, last_date FROM ({_WINDOW_STATS})
"""

MULTI_WINDOW_STATS_SQL = PARSED_REVIEWS_CTE + """
, lengths AS (SELECT window_seconds::BIGINT AS window_seconds
                FROM (VALUES (60), (300), (3600)) AS t(window_seconds))
SELECT window_seconds::INTEGER AS window_seconds,
       make_timestamp(epoch_us(publish_time) // (window_seconds * 1000000) * (window_seconds * 1000000)) AS window_start,
       make_timestamp(epoch_us(publish_time) // (window_seconds * 1000000) * (window_seconds * 1000000)
                      + window_seconds * 1000000) AS window_end,
       url, count(*) AS num_reviews, avg(score) AS score,
       min(processing_time) AS first_date, max(processing_time) AS last_date
FROM accepted CROSS JOIN lengths
GROUP BY ALL
"""

BACKFILLED_REVIEW_STATS_SQL = PARSED_REVIEWS_CTE + f"""
SELECT url, num_reviews, score, first_date, last_date FROM ({_WINDOW_STATS})
WHERE window_start >= TIMESTAMP '2026-03-04 00:00:00'
  AND window_end <= TIMESTAMP '2026-03-06 00:00:00'
"""

ARCHIVE_AND_REVIEW_STATS_SQL = PARSED_REVIEWS_CTE + f"""
SELECT url, num_reviews, score,
       first_date AT TIME ZONE 'UTC' AS first_date, last_date AT TIME ZONE 'UTC' AS last_date
FROM stats_archive
UNION ALL
SELECT url, num_reviews, score, first_date, last_date FROM ({_WINDOW_STATS})
"""

QUARANTINED_MESSAGES_SQL = PARSED_REVIEWS_CTE + """
SELECT message_id, topic, publish_time, pull_time, value, error AS reason
FROM reviews WHERE error IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = PARSED_REVIEWS_CTE + """
SELECT topic, error AS reason, count(*) AS num_rows, count(DISTINCT message_id) AS num_messages
FROM reviews WHERE error IS NOT NULL GROUP BY topic, error
"""

CONFIGURED_JOB_STATS_SQL = PARSED_REVIEWS_CTE + r"""
, jobs AS (
  SELECT job_id, topic, CAST(trunc(window_interval) AS BIGINT) AS secs,
         regexp_replace(regexp_extract(output_table, '^(.*)\.[^.]*$', 1), '^[^:]*:', '') AS dataset,
         regexp_extract(output_table, '[^.]*$') AS table_name
  FROM job_settings
  WHERE window_interval IS NOT NULL AND trunc(window_interval) >= 1
)
SELECT j.job_id, j.dataset, j.table_name, a.url, count(*) AS num_reviews, avg(a.score) AS score,
       min(a.processing_time) AS first_date, max(a.processing_time) AS last_date
FROM accepted a JOIN jobs j ON a.topic = j.topic
GROUP BY j.job_id, j.dataset, j.table_name, epoch_us(a.publish_time) // (j.secs * 1000000), a.url
"""

# Field rows of the schema sheets: header and all-blank rows skipped.
_FIELD_ROWS = r"""
WITH rows AS (
  SELECT sheet, row_no::INTEGER AS position, name,
         CASE upper(type) WHEN 'STRING' THEN 'string' WHEN 'INTEGER' THEN 'bigint'
              WHEN 'INT64' THEN 'bigint' WHEN 'FLOAT' THEN 'double'
              WHEN 'FLOAT64' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp' END AS data_type,
         CASE upper(mode) WHEN '' THEN true WHEN 'NULLABLE' THEN true
              WHEN 'REQUIRED' THEN false END AS nullable
  FROM table_fields
  WHERE row_no <> 0 AND NOT (trim(name) = '' AND trim(type) = '' AND trim(mode) = '')
)
"""

DECLARED_FIELDS_SQL = _FIELD_ROWS + r"""
SELECT sheet, position, name, data_type, nullable,
       CASE WHEN NOT regexp_full_match(name, '[A-Za-z_][A-Za-z0-9_]*') THEN 'bad_name'
            WHEN data_type IS NULL THEN 'unknown_type'
            WHEN nullable IS NULL THEN 'unknown_mode' END AS problem
FROM rows
"""

STATS_TABLE_COLUMNS_SQL = _FIELD_ROWS + """
SELECT position, name, data_type, nullable FROM rows WHERE sheet = 'schema'
"""

CONFORMED_ARCHIVE_SQL = """
SELECT url::VARCHAR AS url, num_reviews::BIGINT AS num_reviews, score::DOUBLE AS score,
       first_date AT TIME ZONE 'UTC' AS first_date, last_date AT TIME ZONE 'UTC' AS last_date
FROM stats_archive
"""

MESSAGE_FILES_AS_MESSAGES_SQL = """
SELECT path, modification_time AT TIME ZONE 'UTC' AS publish_time, content AS value
FROM message_files WHERE length > 0
"""

DELIVERED_MESSAGES_SQL = """
SELECT message_id, topic, publish_time AT TIME ZONE 'UTC' AS publish_time,
       pull_time AT TIME ZONE 'UTC' AS pull_time, ordering_key, value
FROM review_log
"""

REDELIVERY_SUMMARY_SQL = """
WITH per_delivery AS (
  SELECT topic, message_id, pull_time, count(*) AS copies
  FROM review_log GROUP BY topic, message_id, pull_time
),
per_message AS (
  SELECT topic, message_id, sum(copies) AS rows, count(*) AS deliveries,
         sum(copies - 1) AS repeated_rows
  FROM per_delivery GROUP BY topic, message_id
)
SELECT topic, sum(rows)::BIGINT AS num_rows, count(*) AS num_messages,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered_messages,
       sum(repeated_rows)::BIGINT AS repeated_rows
FROM per_message GROUP BY topic
"""

DELIVERY_LAG_PROFILE_SQL = """
WITH lags AS (
  SELECT topic, date_trunc('hour', publish_time AT TIME ZONE 'UTC') AS publish_hour,
         epoch_us(pull_time) - epoch_us(publish_time) AS lag_us
  FROM review_log
)
SELECT topic, publish_hour, count(*) AS num_rows,
       count(*) FILTER (WHERE lag_us > 60000000) AS lag_over_1m,
       count(*) FILTER (WHERE lag_us > 600000000) AS lag_over_10m,
       count(*) FILTER (WHERE lag_us > 3600000000) AS lag_over_1h,
       count(*) FILTER (WHERE lag_us < 0) AS pulled_before_publish,
       max(lag_us) / 1000000.0 AS max_lag_seconds
FROM lags GROUP BY topic, publish_hour
"""

DAILY_URL_STATS_SQL = PARSED_REVIEWS_CTE + """
SELECT make_timestamp(epoch_us(publish_time) // 86400000000 * 86400000000) AS window_start,
       make_timestamp(epoch_us(publish_time) // 86400000000 * 86400000000 + 86400000000) AS window_end,
       url, count(*) AS num_reviews, avg(score) AS score,
       min(processing_time) AS first_date, max(processing_time) AS last_date
FROM accepted GROUP BY ALL
"""

# Landing files (message_files) as deliveries: each non-empty file one
# message at its file time, the path as message id.
_FILES_AS_DELIVERIES = """(
  SELECT path AS message_id, 'files' AS topic, modification_time AS publish_time,
         modification_time AS pull_time, NULL::VARCHAR AS ordering_key, content AS value
  FROM message_files WHERE length > 0
) AS review_log"""

# The parse of landing files, as PARSED_REVIEWS_CTE does for the delivery log.
PARSED_FILE_REVIEWS_CTE = PARSED_REVIEWS_CTE.replace("FROM review_log", "FROM " + _FILES_AS_DELIVERIES)

# Per 60-second window (by file time) and URL: accepted files and their
# positive share.  The dates follow the worker clock and are left out.
FILE_WINDOW_COUNTS_SQL = PARSED_FILE_REVIEWS_CTE + """
SELECT url, count(*) AS num_reviews, avg(score) AS score
FROM accepted GROUP BY window_start, url
"""

# Per URL over all windows: accepted files and how many of them are positive.
FILE_URL_TOTALS_SQL = PARSED_FILE_REVIEWS_CTE + """
SELECT url, count(*) AS num_files, sum(score)::BIGINT AS num_positive
FROM accepted GROUP BY url
"""

# Accepted deliveries a per-topic stream with 1-minute triggers would drop,
# for watermark delays of 1 min, 10 min and 1 h (late filter at the
# watermark of two non-empty batches back).
LATE_DELIVERIES_SQL = PARSED_REVIEWS_CTE + """
, rows AS (
  SELECT topic, publish_time, window_end, epoch_us(pull_time) // 60000000 AS slice
  FROM accepted
),
per_slice AS (SELECT topic, slice, max(publish_time) AS latest FROM rows GROUP BY topic, slice),
marks AS (
  SELECT topic, slice,
         max(latest) OVER (PARTITION BY topic ORDER BY slice
                           RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS mark
  FROM per_slice
)
SELECT r.topic, make_timestamp(epoch_us(r.publish_time) // 3600000000 * 3600000000) AS publish_hour,
       count(*) AS num_rows,
       count(*) FILTER (WHERE r.window_end <= m.mark - INTERVAL 60 SECOND) AS dropped_1m,
       count(*) FILTER (WHERE r.window_end <= m.mark - INTERVAL 600 SECOND) AS dropped_10m,
       count(*) FILTER (WHERE r.window_end <= m.mark - INTERVAL 3600 SECOND) AS dropped_1h
FROM rows r JOIN marks m USING (topic, slice)
GROUP BY ALL
"""

ITEM_STANDINGS_SQL = PARSED_REVIEWS_CTE + r"""
, counted AS (
  SELECT url, num_reviews AS old, num_reviews * score AS old_positive, 0 AS new, 0.0 AS new_positive,
         least(first_date, last_date) AT TIME ZONE 'UTC' AS first, greatest(first_date, last_date) AT TIME ZONE 'UTC' AS last
  FROM stats_archive
  UNION ALL
  SELECT url, 0, 0.0, 1, score, processing_time, processing_time FROM accepted
),
placed AS (SELECT *, regexp_extract(trim(url, E' \t\r\n'), '^[^?#]*') AS place FROM counted),
cut AS (SELECT *, CASE WHEN contains(place, '://') THEN regexp_extract(place, '^(.*?://[^/]*)', 1, 's') ELSE '' END AS head FROM placed)
SELECT nfc_normalize(rtrim(translate(head, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                           || substr(place, length(head) + 1), '/')) AS item,
       sum(old + new)::BIGINT AS num_reviews,
       sum(old_positive + new_positive) / nullif(sum(old + new), 0) AS score,
       sum(old_positive) / nullif(sum(old), 0) AS archived_score,
       sum(new_positive) / nullif(sum(new), 0) AS new_score,
       min(first) AS first_date, max(last) AS last_date
FROM cut GROUP BY 1
"""

REVIEW_BURSTS_SQL = PARSED_REVIEWS_CTE + r"""
, once AS (
  SELECT url, publish_time, error, CASE WHEN review = 'positive' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS score
  FROM reviews QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY pull_time) = 1
),
gaps AS (
  SELECT *, coalesce(publish_time - lag(publish_time) OVER w > INTERVAL 5 MINUTE, true)::INT AS opens
  FROM once WHERE error IS NULL WINDOW w AS (PARTITION BY url ORDER BY publish_time)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY url ORDER BY publish_time ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT url, min(publish_time) AS burst_start, max(publish_time) AS burst_end,
       count(*) AS num_reviews, avg(score) AS score
FROM numbered GROUP BY url, burst
"""

JOB_RUN_REPORT_SQL = f"""
WITH stats AS ({CONFIGURED_JOB_STATS_SQL}),
outcomes AS ({PARSED_REVIEWS_CTE} SELECT topic, count(*) AS n, count(*) FILTER (WHERE error IS NULL) AS good FROM parsed GROUP BY topic),
settings AS (
  SELECT *, window_interval IS NOT NULL AND trunc(window_interval) >= 1 AS valid,
         regexp_replace(output_table, '^[^:]*:', '') AS place
  FROM job_settings
),
written AS (SELECT job_id, count(*) AS n FROM stats GROUP BY job_id),
held AS (SELECT dataset || '.' || table_name AS place, count(*) AS n FROM stats GROUP BY ALL)
SELECT s.job_id, coalesce(s.valid, false) AS valid,
       CASE WHEN s.valid THEN coalesce(o.n, 0) END AS messages_read,
       CASE WHEN s.valid THEN coalesce(o.good, 0) END AS messages_accepted,
       CASE WHEN s.valid THEN coalesce(o.n - o.good, 0) END AS messages_rejected,
       CASE WHEN s.valid THEN coalesce(w.n, 0) END AS rows_written,
       CASE WHEN s.valid THEN coalesce(h.n, 0) END AS table_rows
FROM settings s LEFT JOIN outcomes o USING (topic) LEFT JOIN written w USING (job_id) LEFT JOIN held h USING (place)
"""


# Messages of the subscription as deliveries, and the moment at which each one's window closes.
IDLE_STREAM_STATS_SQL = PARSED_REVIEWS_CTE.replace("FROM review_log", """FROM (
    SELECT m.message_id, NULL AS topic, m.publish_time, pull_time, NULL AS ordering_key, m.value
    FROM (SELECT pull_time, unnest(messages) AS m FROM pull_responses))""") + """
SELECT * FROM (
  SELECT window_start, window_end, url, count(*) AS num_reviews, avg(score) AS score,
         min(processing_time) AS first_date, max(processing_time) AS last_date
  FROM accepted WHERE pull_time < window_end + INTERVAL 60 SECONDS GROUP BY ALL)
WHERE window_end + INTERVAL 60 SECONDS <= (SELECT max(pull_time) AT TIME ZONE 'UTC' FROM pull_responses)
"""

ITEM_RANKING_SQL = PARSED_REVIEWS_CTE + r"""
, once AS (
  SELECT url, publish_time, error, (review IS NOT DISTINCT FROM 'positive')::INT AS positive
  FROM reviews QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY pull_time) = 1
),
placed AS (SELECT *, make_timestamp(epoch_us(publish_time))::DATE AS day, regexp_extract(trim(url, E' \t\r\n'), '^[^?#]*') AS place
           FROM once WHERE error IS NULL AND url IS NOT NULL),
cut AS (SELECT *, CASE WHEN contains(place, '://') THEN regexp_extract(place, '^(.*?://[^/]*)', 1, 's') ELSE '' END AS head FROM placed),
counted AS (
  SELECT day, positive, nfc_normalize(rtrim(translate(head, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                                            || substr(place, length(head) + 1), '/')) AS item
  FROM cut
),
standing AS (
  SELECT days.day, item, count(*) AS n, sum(positive)::BIGINT AS k, k / n AS p
  FROM (SELECT DISTINCT day FROM counted) AS days JOIN counted ON counted.day <= days.day GROUP BY days.day, item
),
bounds AS (
  SELECT *, round((p + 3.8416::DOUBLE / (2 * n) - 1.96::DOUBLE * sqrt(p * (1 - p) / n + 3.8416::DOUBLE / (4 * n * n))) / (1 + 3.8416::DOUBLE / n), 9) AS bound
  FROM standing
),
ranked AS (SELECT *, rank() OVER (PARTITION BY day ORDER BY bound DESC) AS place FROM bounds)
SELECT day, item, n AS num_reviews, k AS num_positive, bound, place, lag(place) OVER (PARTITION BY item ORDER BY day) AS place_before
FROM ranked
"""

CAPTURED_MESSAGES_SQL = """
WITH delivered AS (
  SELECT pull_id, pull_time AT TIME ZONE 'UTC' AS pull_time, unnest(messages) AS m, generate_subscripts(messages, 1) AS place
  FROM pull_responses
)
SELECT m.message_id AS message_id, m.publish_time AT TIME ZONE 'UTC' AS publish_time, pull_time, m.value AS value
FROM delivered WHERE m IS NOT NULL
QUALIFY m.message_id IS NULL OR row_number() OVER (PARTITION BY m.message_id ORDER BY pull_id, place) = 1
"""
