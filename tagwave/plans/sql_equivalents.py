"""The batch jobs restated as DuckDB SQL over the same tables.

Each constant states what one job returns in plain SQL over views named like
the tables (``tweets``, ``tweet_feed``, ``lang_names``, ``blocked_langs``). The
tests run them with DuckDB and compare the results with the Spark jobs. They
expand every row into its 12 windows directly, without panes, so they also
check the pane arithmetic. Ranks are cast to INT and sums to BIGINT to match
Spark's types; null order is stated wherever a null can be sorted.
"""

# Tokens: split on runs of the six ASCII whitespace characters, drop empty tokens.
_TOKENS = r"""
toks AS (
  SELECT tweet_id, received_at, created_at, user_id, lang, text,
         list_filter(string_split_regex(text, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS arr
  FROM tweets)"""

# Hashtag occurrences: tokens whose first character is the ASCII '#'.
_TAGS = _TOKENS + r""",
tags AS (
  SELECT tweet_id, received_at, created_at, lang, tag
  FROM (SELECT tweet_id, received_at, created_at, lang, unnest(arr) AS tag FROM toks)
  WHERE starts_with(tag, '#'))"""

# Every tag occurrence in each of the 12 windows of 60 s sliding by 5 s that hold it.
_WINDOWED = _TAGS + r""",
occ AS (
  SELECT (epoch_us(received_at) // 5000000 + i) * 5 AS window_end, lang, tag
  FROM tags, range(1, 13) AS r(i))"""

_LANG_COUNTS = _WINDOWED + r""",
lang_counts AS (SELECT window_end, lang, tag, count(*) AS cnt FROM occ GROUP BY ALL)"""

_COUNTS = _WINDOWED + r""",
counts AS (SELECT window_end, tag, count(*) AS cnt FROM occ GROUP BY ALL)"""

_TOP = _COUNTS + r""",
top AS (
  SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag) AS INT) AS rank,
         tag, cnt
  FROM counts QUALIFY rank <= 10)"""

_TOP_BY_LANG = _LANG_COUNTS + r""",
top_by_lang AS (
  SELECT window_end, lang,
         CAST(row_number() OVER (PARTITION BY window_end, lang ORDER BY cnt DESC, tag) AS INT) AS rank,
         tag, cnt
  FROM lang_counts QUALIFY rank <= 10)"""

# Every tick from the first window that can hold a row to the last.
_TICKS = r"""
bounds AS (SELECT min(epoch_us(received_at) // 5000000) AS lo, max(epoch_us(received_at) // 5000000) AS hi
           FROM tweets),
ticks AS (SELECT unnest(range((lo + 1) * 5, (hi + 12) * 5 + 1, 5)) AS window_end FROM bounds)"""

_WINDOW_TICKS = "WITH" + _WINDOWED + "," + _TICKS + r""",
n AS (SELECT window_end, count(*) AS n FROM occ GROUP BY ALL),
wt AS (SELECT t.window_end, CAST(coalesce(n.n, 0) AS BIGINT) AS n_tags, coalesce(n.n, 0) = 0 AS is_empty
       FROM ticks t LEFT JOIN n USING (window_end))"""

TOKENS_SQL = "WITH" + _TOKENS + r"""
SELECT tweet_id, received_at, CAST(generate_subscripts(arr, 1) - 1 AS INT) AS pos, unnest(arr) AS token
FROM toks"""

TOKENS_BY_LANG_SQL = "WITH" + _TOKENS + r"""
SELECT tweet_id, lang, CAST(generate_subscripts(arr, 1) - 1 AS INT) AS pos, unnest(arr) AS token
FROM toks"""

HASHTAGS_SQL = "WITH" + _TAGS + "\nSELECT tweet_id, received_at, tag FROM tags"

HASHTAGS_BY_LANG_SQL = "WITH" + _TAGS + "\nSELECT tweet_id, received_at, lang, tag FROM tags"

TICK_BUCKETS_SQL = "WITH" + _TOKENS + r"""
SELECT (epoch_us(received_at) // 5000000 + 1) * 5 AS bucket_end, count(*) AS n_rows,
       CAST(sum(coalesce(len(list_filter(arr, lambda x: starts_with(x, '#'))), 0)) AS BIGINT) AS n_tags
FROM toks GROUP BY ALL"""

TAG_COUNTS_SQL = "WITH" + _COUNTS + "\nSELECT window_end, tag, cnt FROM counts"

LANG_TAG_COUNTS_SQL = "WITH" + _LANG_COUNTS + "\nSELECT window_end, lang, tag, cnt FROM lang_counts"

TOP_TAGS_SQL = "WITH" + _TOP + "\nSELECT window_end, rank, tag, cnt FROM top"

TOP_TAGS_BY_LANG_SQL = "WITH" + _TOP_BY_LANG + "\nSELECT window_end, lang, rank, tag, cnt FROM top_by_lang"

TOP_LANGS_BY_TAG_SQL = "WITH" + _TOP + _LANG_COUNTS.replace(_WINDOWED, "", 1) + r"""
SELECT t.window_end, t.tag, t.rank AS tag_rank, c.lang, c.cnt,
       CAST(row_number() OVER (PARTITION BY t.window_end, t.tag ORDER BY c.cnt DESC, c.lang NULLS LAST) AS INT)
         AS lang_rank
FROM top t JOIN lang_counts c ON c.window_end = t.window_end AND c.tag = t.tag"""

TOP_LANGS_SQL = "WITH" + _WINDOWED + r"""
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n_tags DESC, lang) AS INT) AS lang_rank,
       lang, n_tags
FROM (SELECT window_end, lang, count(*) AS n_tags FROM occ WHERE lang IS NOT NULL GROUP BY ALL)
QUALIFY lang_rank <= 4"""

CUSTOM_WINDOW_TOP_TAGS_SQL = "WITH" + _TAGS + r""",
c AS (SELECT (epoch_us(received_at) // 60000000 + i) * 60 AS window_end, tag, count(*) AS cnt
      FROM tags, range(1, 6) AS r(i) GROUP BY ALL)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag) AS INT) AS rank,
       tag, cnt
FROM c QUALIFY rank <= 20"""

HOURLY_TOP_TAGS_SQL = "WITH" + _TAGS + r""",
c AS (SELECT to_timestamp((epoch_us(received_at) // 3600000000) * 3600) AS hour_start, tag, count(*) AS cnt
      FROM tags GROUP BY ALL)
SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY cnt DESC, tag) AS INT) AS rank,
       tag, cnt
FROM c QUALIFY rank <= 10"""

RISING_TAGS_SQL = "WITH" + _COUNTS + r"""
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY rise DESC, tag) AS INT) AS rank,
       tag, cnt, prev_cnt, rise
FROM (SELECT c.window_end, c.tag, c.cnt, CAST(coalesce(p.cnt, 0) AS BIGINT) AS prev_cnt,
             c.cnt - coalesce(p.cnt, 0) AS rise
      FROM counts c LEFT JOIN counts p ON p.window_end = c.window_end - 60 AND p.tag = c.tag)
WHERE rise > 0
QUALIFY rank <= 10"""

TOP_TAG_TENURE_SQL = "WITH" + _TOP + r"""
SELECT tag, count(*) AS n_ticks, min(window_end) AS first_tick, max(window_end) AS last_tick,
       min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM top GROUP BY tag"""

RANKED_LISTS_SQL = "WITH" + _TOP + _TOP_BY_LANG.replace(_WINDOWED, "", 1) + r"""
SELECT window_end, 'global' AS scope, CAST(NULL AS VARCHAR) AS lang,
       list(struct_pack(tag := tag, count := cnt) ORDER BY rank) AS top_tags
FROM top GROUP BY window_end
UNION ALL
SELECT window_end, 'lang' AS scope, lang, list(struct_pack(tag := tag, count := cnt) ORDER BY rank)
FROM top_by_lang GROUP BY window_end, lang"""

WINDOW_TICKS_SQL = _WINDOW_TICKS + "\nSELECT window_end, n_tags, is_empty FROM wt"

IDLE_TRIP_SQL = _WINDOW_TICKS + r"""
SELECT window_end, n_tags, is_empty, empties_before, empties_before > 3 AS tripped
FROM (SELECT *, CAST(coalesce(sum(CAST(is_empty AS INT)) OVER (ORDER BY window_end
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS empties_before
      FROM wt)"""

IDLE_PERIODS_SQL = _WINDOW_TICKS + r"""
SELECT min(window_end) AS first_tick, max(window_end) AS last_tick, count(*) AS n_ticks
FROM (SELECT window_end, window_end // 5 - row_number() OVER (ORDER BY window_end) AS grp FROM wt WHERE is_empty)
GROUP BY grp"""

TICK_SUMMARY_SQL = "WITH" + _TOKENS + "," + _TICKS + r""",
rows_in AS (
  SELECT (epoch_us(received_at) // 5000000 + i) * 5 AS window_end, tweet_id, lang,
         list_filter(arr, lambda x: starts_with(x, '#')) AS tg
  FROM toks, range(1, 13) AS r(i)),
per_row AS (
  SELECT window_end, count(*) AS n_rows, count(DISTINCT tweet_id) AS n_posts,
         count(*) FILTER (WHERE len(tg) > 0) AS n_tagged,
         CAST(coalesce(sum(len(tg)), 0) AS BIGINT) AS n_tags, count(DISTINCT lang) AS n_langs
  FROM rows_in GROUP BY window_end),
per_tag AS (
  SELECT window_end, count(DISTINCT tag) AS n_distinct_tags
  FROM (SELECT window_end, unnest(tg) AS tag FROM rows_in) GROUP BY window_end)
SELECT t.window_end, coalesce(n_rows, 0) AS n_rows, coalesce(n_posts, 0) AS n_posts,
       coalesce(n_tagged, 0) AS n_tagged, coalesce(n_tags, 0) AS n_tags,
       coalesce(n_distinct_tags, 0) AS n_distinct_tags, coalesce(n_langs, 0) AS n_langs
FROM ticks t LEFT JOIN per_row USING (window_end) LEFT JOIN per_tag USING (window_end)"""

LANG_ACTIVITY_SQL = "WITH" + _TOKENS + r""",
rows_in AS (
  SELECT (epoch_us(received_at) // 5000000 + i) * 5 AS window_end, lang,
         list_filter(arr, lambda x: starts_with(x, '#')) AS tg
  FROM toks, range(1, 13) AS r(i)),
per_row AS (
  SELECT window_end, lang, count(*) AS n_rows, count(*) FILTER (WHERE len(tg) > 0) AS n_tagged,
         CAST(coalesce(sum(len(tg)), 0) AS BIGINT) AS n_tags
  FROM rows_in GROUP BY ALL),
per_tag AS (
  SELECT window_end, lang, count(DISTINCT tag) AS n_distinct_tags
  FROM (SELECT window_end, lang, unnest(tg) AS tag FROM rows_in) GROUP BY ALL)
SELECT r.window_end, r.lang, n_rows, n_tagged, n_tags, coalesce(n_distinct_tags, 0) AS n_distinct_tags
FROM per_row r LEFT JOIN per_tag t ON t.window_end = r.window_end AND t.lang IS NOT DISTINCT FROM r.lang"""

BOARD_CHANGES_SQL = "WITH" + _TOP + "," + _TICKS + r""",
pairs AS (
  SELECT coalesce(c.window_end, p.window_end + 5) AS window_end, coalesce(c.tag, p.tag) AS tag,
         c.rank AS cur_rank, p.rank AS prev_rank
  FROM top c FULL OUTER JOIN top p ON c.window_end = p.window_end + 5 AND c.tag = p.tag)
SELECT window_end, tag, CASE WHEN cur_rank IS NOT NULL THEN 'enter' ELSE 'leave' END AS change,
       coalesce(cur_rank, prev_rank) AS rank
FROM pairs
WHERE (cur_rank IS NULL OR prev_rank IS NULL)
  AND window_end IN (SELECT window_end FROM ticks WHERE window_end > (SELECT min(window_end) FROM ticks))"""

PAYLOAD_TOP_TAGS_SQL = _WINDOW_TICKS + r""",
counts AS (SELECT window_end, tag, count(*) AS cnt FROM occ GROUP BY ALL),
top AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag) AS rank, tag, cnt
  FROM counts QUALIFY rank <= 10),
p AS (SELECT window_end, to_json(list(struct_pack(tag := tag, count := cnt) ORDER BY rank)) AS payload
      FROM top GROUP BY window_end)
SELECT wt.window_end, coalesce(CAST(p.payload AS VARCHAR), '[]') AS payload
FROM wt LEFT JOIN p USING (window_end)"""

PAYLOAD_TOP_TAGS_BY_LANG_SQL = _WINDOW_TICKS + r""",
lang_counts AS (SELECT window_end, lang, tag, count(*) AS cnt FROM occ GROUP BY ALL),
top_by_lang AS (
  SELECT window_end, lang, row_number() OVER (PARTITION BY window_end, lang ORDER BY cnt DESC, tag) AS rank,
         tag, cnt
  FROM lang_counts QUALIFY rank <= 10),
objs AS (SELECT window_end, lang, list(struct_pack(tag := tag, count := cnt) ORDER BY rank) AS top_tags
         FROM top_by_lang GROUP BY ALL),
p AS (SELECT window_end,
             to_json(list(CASE WHEN lang IS NULL THEN to_json(struct_pack(topTags := top_tags))
                               ELSE to_json(struct_pack(lang := lang, topTags := top_tags)) END
                          ORDER BY lang NULLS FIRST)) AS payload
      FROM objs GROUP BY window_end)
SELECT wt.window_end, coalesce(CAST(p.payload AS VARCHAR), '[]') AS payload
FROM wt LEFT JOIN p USING (window_end)"""

TEXT_REPORT_SQL = "WITH" + _TOP_BY_LANG + r"""
SELECT window_end, lang,
       coalesce(lang, 'null') || ' :' || chr(10) ||
       string_agg(' (' || tag || ',' || CAST(cnt AS VARCHAR) || ')', '' ORDER BY rank) AS report
FROM top_by_lang GROUP BY window_end, lang"""

LANGUAGE_NAMES_SQL = "WITH" + _TOP_BY_LANG + r"""
SELECT t.window_end, t.lang, n.lang_name, t.rank, t.tag, t.cnt
FROM top_by_lang t JOIN lang_names n ON n.lang = t.lang"""

BLOCKED_LANGUAGES_SQL = "WITH" + _TOP_BY_LANG + r"""
SELECT window_end, lang, rank, tag, cnt FROM top_by_lang t
WHERE NOT EXISTS (SELECT 1 FROM blocked_langs b WHERE b.lang = t.lang)"""

NAMED_BOARD_PAYLOAD_SQL = _WINDOW_TICKS + r""",
lang_counts AS (SELECT window_end, lang, tag, count(*) AS cnt FROM occ GROUP BY ALL),
top_by_lang AS (
  SELECT window_end, lang, row_number() OVER (PARTITION BY window_end, lang ORDER BY cnt DESC, tag) AS rank,
         tag, cnt
  FROM lang_counts QUALIFY rank <= 10),
kept AS (
  SELECT t.*, n.lang_name FROM top_by_lang t JOIN lang_names n ON n.lang = t.lang
  WHERE NOT EXISTS (SELECT 1 FROM blocked_langs b WHERE b.lang = t.lang)),
objs AS (SELECT window_end, lang, lang_name,
                list(struct_pack(tag := tag, count := cnt) ORDER BY rank) AS top_tags
         FROM kept GROUP BY ALL),
p AS (SELECT window_end,
             to_json(list(struct_pack(lang := lang, name := lang_name, topTags := top_tags) ORDER BY lang))
               AS payload
      FROM objs GROUP BY window_end)
SELECT wt.window_end, coalesce(CAST(p.payload AS VARCHAR), '[]') AS payload
FROM wt LEFT JOIN p USING (window_end)"""

UNKNOWN_LANG_CODES_SQL = r"""
SELECT lang, count(*) AS n_rows, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM tweets t
WHERE NOT EXISTS (SELECT 1 FROM lang_names n WHERE n.lang = t.lang)
GROUP BY lang"""

_LATEST = _TOP + _TOP_BY_LANG.replace(_WINDOWED, "", 1) + r""",
latest AS (
  SELECT 'global' AS scope, CAST(NULL AS VARCHAR) AS lang, window_end, rank, tag, cnt
  FROM top WHERE window_end = 1740836700
  UNION ALL
  SELECT 'lang', lang, window_end, rank, tag, cnt
  FROM (SELECT *, max(window_end) OVER (PARTITION BY lang) AS last_end
        FROM top_by_lang WHERE window_end <= 1740836700)
  WHERE window_end = last_end)"""

LATEST_BOARDS_SQL = "WITH" + _LATEST + "\nSELECT scope, lang, window_end, rank, tag, cnt FROM latest"

DASHBOARD_VIEW_SQL = "WITH" + _LATEST + r"""
SELECT scope, lang, CAST(NULL AS VARCHAR) AS lang_name, window_end, rank, tag, cnt
FROM latest WHERE scope = 'global'
UNION ALL
SELECT l.scope, l.lang, n.lang_name, l.window_end, l.rank, l.tag, l.cnt
FROM latest l JOIN lang_names n ON n.lang = l.lang
WHERE l.scope = 'lang' AND NOT EXISTS (SELECT 1 FROM blocked_langs b WHERE b.lang = l.lang)"""

_DEDUP = r"""
firsts AS (
  SELECT * FROM tweets
  QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at NULLS FIRST, created_at NULLS FIRST,
                             user_id NULLS FIRST, lang NULLS FIRST, text NULLS FIRST,
                             retweet_of NULLS FIRST) = 1)"""

DEDUP_FEED_SQL = "WITH" + _DEDUP + r"""
SELECT tweet_id, received_at, created_at, user_id, lang, text, retweet_of FROM firsts"""

TAG_TOTALS_SQL = "WITH" + _TAGS + r"""
SELECT tag, count(*) AS n_occurrences, count(DISTINCT tweet_id) AS n_posts,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM tags GROUP BY tag"""

_EVENT_COUNTS = _DEDUP + "," + _TAGS.replace("FROM tweets)", "FROM firsts)", 1) + r""",
ecounts AS (
  SELECT (epoch_us(created_at) // 5000000 + i) * 5 AS window_end, tag, count(*) AS cnt
  FROM tags, range(1, 13) AS r(i) GROUP BY ALL)"""

EVENT_TIME_TAG_COUNTS_SQL = "WITH" + _EVENT_COUNTS + "\nSELECT window_end, tag, cnt FROM ecounts"

EVENT_TIME_TOP_TAGS_SQL = "WITH" + _EVENT_COUNTS + r"""
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag) AS INT) AS rank,
       tag, cnt
FROM ecounts QUALIFY rank <= 10"""

LATE_ARRIVALS_SQL = r"""
WITH w AS (
  SELECT tweet_id, received_at, created_at,
         max(created_at) OVER (ORDER BY epoch_us(received_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND
           AS watermark
  FROM tweets)
SELECT tweet_id, received_at, created_at, watermark,
       (epoch_us(watermark) - epoch_us(created_at)) // 1000 AS lateness_ms
FROM w WHERE created_at < watermark"""

# A status line: a JSON object with an integer id that fits 64 bits and a readable created_at.
_FEED = r"""
lines AS (
  SELECT received_at, value, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM tweet_feed),
fields AS (
  SELECT received_at, value, j, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS post_id,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'),
                   '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
              THEN try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') END
           AS created_at,
         CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
         CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text
  FROM lines)"""

PARSE_POSTS_SQL = "WITH" + _FEED + r"""
SELECT received_at, post_id, created_at, lang, text FROM fields
WHERE is_object AND post_id IS NOT NULL AND created_at IS NOT NULL"""

FEED_REJECTS_SQL = "WITH" + _FEED + r"""
SELECT received_at, value,
       CASE WHEN regexp_full_match(coalesce(value, ''), '[ \t\n\x0B\f\r]*') THEN 'keepalive'
            WHEN NOT is_object THEN 'malformed'
            WHEN json_exists(j, '$.delete') THEN 'delete'
            WHEN json_exists(j, '$.limit') THEN 'limit'
            ELSE 'invalid' END AS kind
FROM fields
WHERE NOT (is_object AND post_id IS NOT NULL AND created_at IS NOT NULL)"""

# Both payloads and the idle flag of every tick: the rows of the live job and its batch replay.
_BOARDS = _WINDOW_TICKS + r""",
counts AS (SELECT window_end, tag, count(*) AS cnt FROM occ GROUP BY ALL),
top AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, tag) AS rank, tag, cnt
  FROM counts QUALIFY rank <= 10),
gp AS (SELECT window_end, to_json(list(struct_pack(tag := tag, count := cnt) ORDER BY rank)) AS payload
       FROM top GROUP BY window_end),
lang_counts AS (SELECT window_end, lang, tag, count(*) AS cnt FROM occ GROUP BY ALL),
top_by_lang AS (
  SELECT window_end, lang, row_number() OVER (PARTITION BY window_end, lang ORDER BY cnt DESC, tag) AS rank,
         tag, cnt
  FROM lang_counts QUALIFY rank <= 10),
objs AS (SELECT window_end, lang, list(struct_pack(tag := tag, count := cnt) ORDER BY rank) AS top_tags
         FROM top_by_lang GROUP BY ALL),
lp AS (SELECT window_end,
              to_json(list(CASE WHEN lang IS NULL THEN to_json(struct_pack(topTags := top_tags))
                                ELSE to_json(struct_pack(lang := lang, topTags := top_tags)) END
                           ORDER BY lang NULLS FIRST)) AS payload
       FROM objs GROUP BY window_end),
idle AS (
  SELECT *, CAST(coalesce(sum(CAST(is_empty AS INT)) OVER (ORDER BY window_end
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS empties_before
  FROM wt),
boards AS (
  SELECT idle.window_end, coalesce(CAST(gp.payload AS VARCHAR), '[]') AS top_tags,
         coalesce(CAST(lp.payload AS VARCHAR), '[]') AS top_tags_by_lang, empties_before > 3 AS tripped
  FROM idle LEFT JOIN gp USING (window_end) LEFT JOIN lp USING (window_end))"""

BACKFILL_TRENDING_BOARDS_SQL = _BOARDS + "\nSELECT window_end, top_tags, top_tags_by_lang, tripped FROM boards"

LIVE_TRENDING_BOARDS_SQL = BACKFILL_TRENDING_BOARDS_SQL

STREAM_PUBLISH_SQL = _BOARDS + "\nSELECT window_end, top_tags, top_tags_by_lang FROM boards"

IDLE_WATCHDOG_SQL = IDLE_TRIP_SQL

STREAM_WINDOW_COUNTS_SQL = LANG_TAG_COUNTS_SQL

STREAM_LEADERBOARDS_SQL = "WITH" + _TOP + _TOP_BY_LANG.replace(_WINDOWED, "", 1) + r"""
SELECT window_end, 'global' AS scope, CAST(NULL AS VARCHAR) AS lang, rank, tag, cnt FROM top
UNION ALL
SELECT window_end, 'lang' AS scope, lang, rank, tag, cnt FROM top_by_lang"""

BOARD_UPSERT_SQL = "WITH" + _TOP_BY_LANG + r"""
SELECT lang, rank, window_end, tag, cnt
FROM (SELECT *, max(window_end) OVER (PARTITION BY lang) AS last_end FROM top_by_lang)
WHERE window_end = last_end"""

STREAM_SOURCE_SQL = "SELECT tweet_id, received_at, created_at, user_id, lang, text, retweet_of FROM tweets"

INGEST_TWEET_FEED_SQL = PARSE_POSTS_SQL

TOP_ACCOUNT_SHARE_SQL = "WITH" + _TOKENS + r""",
per AS (
  SELECT (epoch_us(received_at) // 5000000 + i) * 5 AS window_end, user_id,
         len(list_filter(arr, lambda x: starts_with(x, '#'))) AS k
  FROM toks, range(1, 13) AS r(i)),
agg AS (SELECT window_end, user_id, sum(k) AS n FROM per GROUP BY ALL HAVING sum(k) > 0),
tot AS (SELECT window_end, sum(n) AS total FROM agg GROUP BY window_end)
SELECT a.window_end, a.user_id, CAST(a.n AS BIGINT) AS n_tags, CAST(t.total AS BIGINT) AS total_tags,
       a.n / t.total AS share
FROM agg a JOIN tot t USING (window_end)
QUALIFY row_number() OVER (PARTITION BY a.window_end ORDER BY a.n DESC, a.user_id) = 1"""

TAG_BURSTS_SQL = "WITH" + _TAGS + r""",
ts AS (SELECT tag, received_at, count(*) AS c FROM tags GROUP BY ALL),
marked AS (
  SELECT tag, received_at, c,
         CASE WHEN lag(received_at) OVER w IS NULL
                OR epoch_us(received_at) - epoch_us(lag(received_at) OVER w) >= 60000000 THEN 1 ELSE 0 END AS s
  FROM ts WINDOW w AS (PARTITION BY tag ORDER BY received_at)),
numbered AS (
  SELECT tag, received_at, c,
         sum(s) OVER (PARTITION BY tag ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM marked),
per_pane AS (
  SELECT tag, b, epoch_us(received_at) // 5000000 AS pane, sum(c) AS c, min(received_at) AS t0,
         max(received_at) AS t1
  FROM numbered GROUP BY ALL)
SELECT tag, min(t0) AS burst_start, max(t1) AS burst_end, CAST(sum(c) AS BIGINT) AS n_occurrences,
       CAST(max(c) AS BIGINT) AS peak_pane_cnt
FROM per_pane GROUP BY tag, b"""

RETWEET_TOP_TAGS_SQL = TOP_TAGS_SQL.replace("FROM tweets)", "FROM tweets WHERE retweet_of IS NULL)", 1)

TAG_SPREAD_SQL = "WITH" + _TOP_BY_LANG + r""",
firsts AS (SELECT tag, lang, min(window_end) AS first_tick FROM top_by_lang GROUP BY tag, lang)
SELECT tag, lang, first_tick, first_tick - min(first_tick) OVER (PARTITION BY tag) AS lag_s
FROM firsts QUALIFY count(*) OVER (PARTITION BY tag) > 1"""

# Distinct tags of each post, over first deliveries.
_POST_TAGS = _DEDUP + "," + _TAGS.replace("FROM tweets)", "FROM firsts)", 1) + r""",
post_tags AS (SELECT DISTINCT tweet_id, tag FROM tags)"""

RELATED_TAGS_SQL = "WITH" + _POST_TAGS + r""",
n AS (SELECT tag, count(*) AS n FROM post_tags GROUP BY tag),
pairs AS (SELECT a.tag, b.tag AS related_tag, count(*) AS n_both
          FROM post_tags a JOIN post_tags b ON a.tweet_id = b.tweet_id AND a.tag <> b.tag GROUP BY ALL),
shares AS (SELECT p.tag, related_tag, n_both, n_both / (a.n + b.n - n_both) AS overlap
             FROM pairs p JOIN n a ON a.tag = p.tag JOIN n b ON b.tag = p.related_tag)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY overlap DESC, n_both DESC, related_tag) AS INT) AS rank,
       related_tag, n_both, overlap
FROM shares QUALIFY rank <= 10"""

RETWEET_CASCADES_SQL = "WITH RECURSIVE" + _DEDUP + r""",
links AS (SELECT tweet_id AS a, retweet_of AS b FROM firsts WHERE retweet_of <> tweet_id),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (SELECT a AS node, a AS other FROM edges UNION SELECT r.node, e.b FROM reached r JOIN edges e ON e.a = r.other),
named AS (SELECT node, min(other) AS cascade_id FROM reached GROUP BY node)
SELECT cascade_id, count(*) AS n_posts, count(DISTINCT user_id) AS n_users, min(created_at) AS first_created,
       max(created_at) AS last_created
FROM firsts JOIN named ON node = tweet_id GROUP BY cascade_id"""

TREND_POSTS_SQL = "WITH" + _POST_TAGS + r""",
board AS (SELECT * FROM (""" + TOP_TAGS_SQL + r""")),
n AS (SELECT retweet_of AS tweet_id, count(*) AS n_retweets FROM firsts WHERE retweet_of IS NOT NULL GROUP BY ALL)
SELECT t.tag, CAST(row_number() OVER (PARTITION BY t.tag ORDER BY n_retweets DESC, created_at, tweet_id) AS INT) AS rank,
       tweet_id, n_retweets, user_id, created_at, text
FROM post_tags t JOIN n USING (tweet_id) JOIN firsts USING (tweet_id)
WHERE retweet_of IS NULL AND t.tag IN (SELECT tag FROM board)
QUALIFY rank <= 10"""

# Posts that no delete notice names by an integer id of 64 bits.
APPLY_DELETE_NOTICES_SQL = "WITH" + _FEED + r""",
posts AS (SELECT * FROM fields WHERE is_object AND post_id IS NOT NULL AND created_at IS NOT NULL),
notices AS (SELECT TRY_CAST(json_extract(j, '$.delete.status.id') AS BIGINT) AS id FROM fields
            WHERE is_object AND NOT (post_id IS NOT NULL AND created_at IS NOT NULL)
              AND json_type(j, '$.delete.status.id') IN ('UBIGINT', 'BIGINT'))
SELECT received_at, post_id, created_at, lang, text FROM posts
WHERE post_id NOT IN (SELECT id FROM notices WHERE id IS NOT NULL)"""

TAG_ARCHIVE_SQL = "WITH" + _TAGS + r"""
SELECT grain_s, epoch_us(received_at) // 1000000 // grain_s * grain_s AS bucket_start, lang, tag, count(*) AS cnt
FROM tags, (VALUES (60), (3600), (86400)) AS g(grain_s) GROUP BY ALL"""
