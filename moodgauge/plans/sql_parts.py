"""Building blocks of the reference SQL that states what each job returns.

The statements are written for DuckDB over the landed tables registered as views under
their own names (raw_posts, raw_comments, polls, poll_pages, terms, lexicon). The test
suite runs them beside the Spark jobs and compares the rows.
"""

from __future__ import annotations

ORIGIN = "https://www.forum.example.org"


def with_ctes(*parts: str, recursive: bool = False) -> str:
    """``WITH [RECURSIVE] cte, cte, ... <final select>``: every part but the last is a CTE."""
    *ctes, final = parts
    head = "WITH RECURSIVE " if recursive else "WITH "
    return (head + ",\n".join(ctes) + "\n" + final) if ctes else final


POSTS = f"""posts_n AS (
  SELECT subreddit, post_id, title, coalesce(author, 'None') AS author,
         make_timestamp(created_utc * 1000000) AS created_utc, score, upvote_ratio, num_comments, url,
         '{ORIGIN}' || permalink AS permalink, is_self,
         CASE WHEN is_self THEN coalesce(selftext, '') ELSE '' END AS selftext
  FROM raw_posts)"""

COMMENTS = f"""comments_n AS (
  SELECT post_id, comment_id, coalesce(author, 'None') AS author,
         make_timestamp(created_utc * 1000000) AS created_utc, score, body,
         '{ORIGIN}' || permalink AS permalink, parent_id,
         coalesce(starts_with(parent_id, 't3_'), false) AS is_root, CAST(coalesce(depth, 0) AS INTEGER) AS depth
  FROM raw_comments
  WHERE NOT coalesce(is_placeholder, false) AND created_utc IS NOT NULL AND score IS NOT NULL)"""

POST_COLUMNS = ("subreddit, post_id, title, author, created_utc, score, upvote_ratio, num_comments, url, "
                "permalink, is_self, selftext")
COMMENT_COLUMNS = "post_id, comment_id, author, created_utc, score, body, permalink, parent_id, is_root, depth"


def parse_date(x: str) -> str:
    """Poll date text (already trimmed) in M/d/yyyy, yyyy-MM-dd or M/d/yy (pivot 70), else NULL."""
    yy = f"CAST(right({x}, 2) AS INTEGER)"
    return f"""CASE
      WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN CAST(try_strptime(
        regexp_extract({x}, '^([0-9]+/[0-9]+/)', 1)
        || CAST(CASE WHEN {yy} < 70 THEN 2000 + {yy} ELSE 1900 + {yy} END AS VARCHAR), '%m/%d/%Y') AS DATE)
    END"""


def polls_parsed(source: str = "polls") -> str:
    """CTE ``polls_p``: poll rows with the repaired, parsed start and end dates."""
    start = "trim(CASE WHEN start_date = '12/1/2/021' THEN '12/1/2021' ELSE start_date END)"
    return f"""polls_p AS (
  SELECT term, start_date, end_date, approving, disapproving, unsure,
         {parse_date(start)} AS start_parsed,
         {parse_date('trim(end_date)')} AS end_parsed
  FROM {source})"""


APPROVAL = """approval AS (
  SELECT CAST(g.d AS DATE) AS date, p.approving, p.disapproving, p.unsure, t.party
  FROM polls_p p LEFT JOIN terms t ON t.term = p.term,
       LATERAL (SELECT unnest(generate_series(p.start_parsed, p.end_parsed, INTERVAL 1 DAY)) AS d) g
  WHERE p.start_parsed IS NOT NULL AND p.end_parsed IS NOT NULL AND p.end_parsed >= p.start_parsed)"""

APPROVAL_PARTS = (polls_parsed(), APPROVAL)


def scored(prefix: str, source: str, text_col: str) -> tuple[str, ...]:
    """CTEs ending in ``<prefix>_scored``: the source rows with sentiment, category and weekday."""
    return (
        f"""{prefix}_src AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM {source})""",
        f"""{prefix}_tok AS MATERIALIZED (
  SELECT rid, unnest(tk) AS tok, unnest(range(1, len(tk) + 1)) AS pos
  FROM (SELECT rid, regexp_extract_all(replace(lower(coalesce({text_col}, '')), '’', ''''),
                                       '[\\p{{L}}'']+') AS tk FROM {prefix}_src))""",
        f"""{prefix}_hit AS (
  SELECT t.rid, greatest(-1.0, least(1.0, l.polarity * coalesce(l1.intensity, 1.0)
           * CASE WHEN coalesce(l1.is_negator, false) OR coalesce(l2.is_negator, false) THEN -0.5 ELSE 1.0 END)) AS v
  FROM {prefix}_tok t
  JOIN lexicon l ON l.word = t.tok AND l.polarity IS NOT NULL
  LEFT JOIN {prefix}_tok t1 ON t1.rid = t.rid AND t1.pos = t.pos - 1
  LEFT JOIN lexicon l1 ON l1.word = t1.tok
  LEFT JOIN {prefix}_tok t2 ON t2.rid = t.rid AND t2.pos = t.pos - 2
  LEFT JOIN lexicon l2 ON l2.word = t2.tok)""",
        f"""{prefix}_score AS (SELECT rid, CAST(avg(v) AS FLOAT) AS s FROM {prefix}_hit GROUP BY rid)""",
        f"""{prefix}_scored AS (
  SELECT src.* EXCLUDE (rid), coalesce(sc.s, CAST(0.0 AS FLOAT)) AS sentiment,
         CASE WHEN CAST(coalesce(sc.s, 0.0) AS DOUBLE) >= 0.05 THEN 'positive'
              WHEN CAST(coalesce(sc.s, 0.0) AS DOUBLE) <= -0.05 THEN 'negative'
              ELSE 'neutral' END AS sentiment_category,
         strftime(src.created_utc, '%a') AS day_of_week
  FROM {prefix}_src src LEFT JOIN {prefix}_score sc ON sc.rid = src.rid)""",
    )


SCORED_POSTS_PARTS = (POSTS, *scored("p", "posts_n", "title"))
SCORED_COMMENTS_PARTS = (COMMENTS, *scored("c", "comments_n", "body"))

WEEKLY_METRICS = ("avg_post_sentiment, avg_post_score, pct_positive_posts, pct_negative_posts, "
                  "avg_comment_sentiment, avg_comment_score, pct_positive_comments, pct_negative_comments, "
                  "weighted_sentiment, sentiment_index")


def side_weekly(prefix: str, source: str, kind: str, plural: str, key: str) -> str:
    """CTE of one side's four weekly measures per key."""
    return f"""{prefix} AS (
  SELECT {key},
         avg(CAST(sentiment AS DOUBLE)) AS avg_{kind}_sentiment, avg(score) AS avg_{kind}_score,
         avg(CASE WHEN sentiment_category = 'positive' THEN 1.0 ELSE 0.0 END) AS pct_positive_{plural},
         avg(CASE WHEN sentiment_category = 'negative' THEN 1.0 ELSE 0.0 END) AS pct_negative_{plural}
  FROM {source} GROUP BY ALL)"""


def combine_sides(name: str, keys: list[str]) -> str:
    """CTE joining both sides' weekly measures, zero-filled, with the combined measures."""
    key_cols = ", ".join(f"coalesce(p.{k}, c.{k}) AS {k}" for k in keys)
    on = " AND ".join(f"p.{k} = c.{k}" for k in keys)
    z = lambda c: f"coalesce({c}, 0.0)"
    ps, pw = z("avg_post_sentiment"), z("avg_post_score")
    cs, cw = z("avg_comment_sentiment"), z("avg_comment_score")
    return f"""{name} AS (
  SELECT {key_cols},
         {ps} AS avg_post_sentiment, {pw} AS avg_post_score,
         {z('pct_positive_posts')} AS pct_positive_posts, {z('pct_negative_posts')} AS pct_negative_posts,
         {cs} AS avg_comment_sentiment, {cw} AS avg_comment_score,
         {z('pct_positive_comments')} AS pct_positive_comments, {z('pct_negative_comments')} AS pct_negative_comments,
         CASE WHEN {pw} + {cw} = 0 THEN 0.0 ELSE ({ps} * {pw} + {cs} * {cw}) / ({pw} + {cw}) END AS weighted_sentiment,
         ({ps} + {cs}) / 2 AS sentiment_index
  FROM wk_p p FULL OUTER JOIN wk_c c ON {on})"""


ISO_KEY = "CAST(year(created_utc) AS INTEGER) AS year, CAST(weekofyear(created_utc) AS INTEGER) AS week"
MONDAY_KEY = "CAST(date_trunc('week', created_utc) AS DATE) + 7 AS week_start_date"

WEEKLY_PARTS = (
    *SCORED_POSTS_PARTS, *SCORED_COMMENTS_PARTS,
    side_weekly("wk_p", "p_scored", "post", "posts", ISO_KEY),
    side_weekly("wk_c", "c_scored", "comment", "comments", ISO_KEY),
    combine_sides("weekly", ["year", "week"]),
)

COMBINED_PARTS = (
    *APPROVAL_PARTS, *WEEKLY_PARTS,
    f"""shifted AS (
  SELECT CASE WHEN week + 1 > 52 THEN year + 1 ELSE year END AS year,
         CASE WHEN week + 1 > 52 THEN week + 1 - 52 ELSE week + 1 END AS week, {WEEKLY_METRICS}
  FROM weekly)""",
    f"""combined AS (
  SELECT CAST(year(a.date) AS INTEGER) AS year, CAST(weekofyear(a.date) AS INTEGER) AS week,
         a.date, a.approving, a.disapproving, a.unsure, a.party, {', '.join('s.' + m.strip() for m in WEEKLY_METRICS.split(','))},
         make_date(CAST(year(a.date) AS INTEGER), 1, 1) + (CAST(weekofyear(a.date) AS INTEGER) - 1) * 7 AS week_start_date,
         s.sentiment_index - a.approving / 100 AS approval_diff
  FROM approval a LEFT JOIN shifted s ON s.year = year(a.date) AND s.week = weekofyear(a.date))""",
)
