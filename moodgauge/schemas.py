"""Declared schemas of the landed tables and of the clean tables built from them."""

from pyspark.sql import types as T

RAW_POSTS = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("search_query", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

RAW_COMMENTS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("is_placeholder", T.BooleanType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

POLLS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("approving", T.DoubleType()),
    T.StructField("disapproving", T.DoubleType()),
    T.StructField("unsure", T.DoubleType()),
])

POLL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

# Polls with the pollster who ran them.
POLLSTER_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("pollster", T.StringType()),
    T.StructField("sample_size", T.LongType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("approving", T.DoubleType()),
    T.StructField("disapproving", T.DoubleType()),
    T.StructField("unsure", T.DoubleType()),
])

# Texts with the sentiment band a reader gave them.
LEXICON_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("band", T.StringType()),
])

TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("party", T.StringType()),
    T.StructField("took_office", T.DateType()),
    T.StructField("left_office", T.DateType()),
    T.StructField("era", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
    T.StructField("is_negator", T.BooleanType()),
])

# Clean posts: the twelve columns every later step uses.
POSTS = T.StructType([
    T.StructField("subreddit", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.TimestampNTZType()),
    T.StructField("score", T.LongType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("selftext", T.StringType()),
])

# Clean comments: the ten columns every later step uses.
COMMENTS = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.TimestampNTZType()),
    T.StructField("score", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("is_root", T.BooleanType()),
    T.StructField("depth", T.IntegerType()),
])

POST_COLUMNS = [f.name for f in POSTS.fields]
COMMENT_COLUMNS = [f.name for f in COMMENTS.fields]

APPROVAL = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("approving", T.DoubleType()),
    T.StructField("disapproving", T.DoubleType()),
    T.StructField("unsure", T.DoubleType()),
    T.StructField("party", T.StringType()),
])
APPROVAL_COLUMNS = [f.name for f in APPROVAL.fields]
