"""Blogs and their posts.

Topics: ``blog_sites`` (blogId, url; a blog is announced again when its url
changes) and ``blog_posts`` (postId, title, content, blogId; a post is sent
again when edited).  Either topic is read two ways: as a plain log where
every message counts, or as an upsert table holding the latest message per
id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators.upsert import latest_per_key
from streamfold.session import use_utc
from streamfold.sources.topics import ARRIVAL, distinct_messages, read_topic

BLOGS = "blog_sites"
POSTS = "blog_posts"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_topic(spark, data_dir, BLOGS), read_topic(spark, data_dir, POSTS)


def current_blogs(blogs: DataFrame) -> DataFrame:
    """Latest message per blogId (blogId, url)."""
    return latest_per_key(
        blogs.where(F.col("blogId").isNotNull()).select("blogId", "url", *ARRIVAL), ["blogId"], list(ARRIVAL)
    ).select("blogId", "url")


def current_posts(posts: DataFrame) -> DataFrame:
    """Latest message per postId (postId, title, content, blogId)."""
    return latest_per_key(
        posts.where(F.col("postId").isNotNull()).select("postId", "title", "content", "blogId", *ARRIVAL),
        ["postId"],
        list(ARRIVAL),
    ).select("postId", "title", "content", "blogId")


def blogs_with_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job, batch form: every blog message with every post message of its blog.

    Old versions are not replaced: k messages of a blog and j of a post give
    k * j rows.  An inner equi-join on blogId; adaptive execution splits the
    partitions of the few blogs that are announced again and again.
    """
    blogs, posts = _inputs(spark, data_dir)
    # Copies share their values, so rows that cannot join go before the shuffle.
    b = distinct_messages(blogs.where(F.col("blogId").isNotNull())).select("blogId", "url")
    p = distinct_messages(posts.where(F.col("blogId").isNotNull())).select(
        "postId", "title", "content", F.col("blogId").alias("p_blogId")
    )
    return b.join(p, F.col("blogId") == F.col("p_blogId")).select(
        "blogId", "url", "postId", "title", "content", F.lit("+I").alias("op")
    )


def blog_latest_url_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts with the current url of their blog."""
    blogs, posts = _inputs(spark, data_dir)
    return current_posts(posts).join(current_blogs(blogs), "blogId").select("postId", "blogId", "url", "title")


def posts_per_blog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts and their content length (characters) per current blog."""
    blogs, posts = _inputs(spark, data_dir)
    per_blog = (
        current_posts(posts)
        .where(F.col("blogId").isNotNull())
        .groupBy("blogId")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum(F.coalesce(F.char_length("content"), F.lit(0))).cast("long").alias("content_chars"),
        )
    )
    return current_blogs(blogs).join(per_blog, "blogId").select("blogId", "url", "posts", "content_chars")


# DuckDB statements stating what the jobs above return, over the topic
# tables registered as views under their own names.  Tests compare them.
_CURRENT_BLOGS = """
  SELECT blogId, url FROM blog_sites WHERE blogId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY blogId ORDER BY ingest_time DESC, msg_id DESC) = 1"""
_CURRENT_POSTS = """
  SELECT postId, title, content, blogId FROM blog_posts WHERE postId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY postId ORDER BY ingest_time DESC, msg_id DESC) = 1"""

BLOGS_WITH_POSTS_SQL = """
WITH b AS (SELECT * FROM blog_sites QUALIFY row_number() OVER (PARTITION BY msg_id) = 1),
     p AS (SELECT * FROM blog_posts QUALIFY row_number() OVER (PARTITION BY msg_id) = 1)
SELECT b.blogId, b.url, p.postId, p.title, p.content, '+I' AS op
FROM b JOIN p ON b.blogId = p.blogId"""

BLOG_LATEST_URL_POSTS_SQL = f"""
SELECT p.postId, p.blogId, b.url, p.title
FROM ({_CURRENT_POSTS}) p JOIN ({_CURRENT_BLOGS}) b ON p.blogId = b.blogId"""

POSTS_PER_BLOG_SQL = f"""
SELECT b.blogId, b.url, count(*) AS posts, sum(coalesce(length(p.content), 0)) AS content_chars
FROM ({_CURRENT_POSTS}) p JOIN ({_CURRENT_BLOGS}) b ON p.blogId = b.blogId
GROUP BY 1, 2"""
