"""Text search and similarity over complaint texts: all-terms search, a
positional inverted index, BM25 ranking, trigram near matches, near-copy
detection, tf-idf keywords, token statistics per script and a category
classifier.

Tokens are maximal runs of letters, digits and combining marks of the
lower-cased text (Thai runs, which have no spaces, stay whole), extracted
JVM-side with ``regexp_extract_all``. Similarity joins use exact prefix
filtering (see ``operators.similarity``), never an all-pairs product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambon.operators.similarity import jaccard_self_join
from tambon.operators.skew import skewed_join
from tambon.plans.common import CURRENT_COMPLAINTS_SQL, current_complaints, trimmed_district
from tambon.session import materialize, scratch_path
from tambon.sources.tables import Tables

TOKEN_PATTERN = r"[\p{L}\p{Nd}\p{M}]+"
WORD_SPLIT = r"[^\p{L}\p{Nd}\p{M}]+"


def tokens(text: Column) -> Column:
    """Token array of a text (empty for an empty text, null for null)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _query_tokens(query: str) -> Column:
    return F.array_distinct(tokens(F.lit(query)))


def _docs(complaints: DataFrame, with_additional: bool = False) -> DataFrame:
    cur = current_complaints(complaints)
    text = F.col("detail")
    if with_additional:
        text = F.concat(F.coalesce("detail", F.lit("")), F.lit(" "), F.coalesce("additional_detail", F.lit("")))
    return cur.select("complaint_id", "tenant_id", "created_at", "district", tokens(text).alias("tok"))


# ------------------------------------------------------------------ search


def fulltext_search(complaints: DataFrame, query: str = "flood drain") -> DataFrame:
    """Current complaints whose detail and additional detail contain every
    query token, with the number of query-token occurrences."""
    d = _docs(complaints, with_additional=True)
    q = _query_tokens(query)
    match = F.forall(q, lambda t: F.array_contains("tok", t))
    hits = F.size(F.filter("tok", lambda t: F.array_contains(q, t)))
    return d.where(match & (F.size(q) > 0)).select("complaint_id", "tenant_id", "created_at", hits.cast("long").alias("hits"))


def run_fulltext_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return fulltext_search(Tables(spark, base_dir).complaints)


def _sql_tokens(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{Nd}}\\p{{M}}]+')"


FULLTEXT_SEARCH_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + f""",
d AS (SELECT complaint_id, tenant_id, created_at,
             {_sql_tokens("coalesce(detail, '') || ' ' || coalesce(additional_detail, '')")} AS tok FROM cur)
SELECT complaint_id, tenant_id, created_at,
       CAST(len(list_filter(tok, lambda t: t IN ('flood', 'drain'))) AS BIGINT) AS hits
FROM d WHERE list_contains(tok, 'flood') AND list_contains(tok, 'drain')"""


def inverted_index(complaints: DataFrame) -> DataFrame:
    """Term -> complaint postings with ascending token positions and tf."""
    d = _docs(complaints)
    p = d.select("complaint_id", F.posexplode("tok").alias("pos", "term"))
    return p.groupBy("term", "complaint_id").agg(
        F.count("*").cast("int").alias("tf"), F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions")
    )


def write_inverted_index(index: DataFrame, path: str, buckets: int = 64) -> None:
    """Write the index hash-bucketed by term (``term_bucket`` partitions),
    sorted by term inside each file, so a lookup reads one bucket."""
    index.withColumn("term_bucket", F.pmod(F.xxhash64("term"), F.lit(buckets))).hint(
        "rebalance", "term_bucket"
    ).sortWithinPartitions("term_bucket", "term", "complaint_id").write.mode("overwrite").partitionBy("term_bucket").parquet(path)


def run_inverted_index(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Writes the index of all current complaints and returns its rows."""
    table = table or scratch_path(spark, "inverted-index")
    index = inverted_index(Tables(spark, base_dir).complaints)
    write_inverted_index(index, table)
    return spark.read.schema(index.schema).parquet(table).select(*index.columns)


INVERTED_INDEX_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + f""",
d AS (SELECT complaint_id, {_sql_tokens("detail")} AS tok FROM cur),
p AS (SELECT complaint_id, unnest(tok) AS term, unnest(generate_series(0, len(tok) - 1)) AS pos FROM d)
SELECT term, complaint_id, CAST(count(*) AS INTEGER) AS tf, list_sort(list(CAST(pos AS INTEGER))) AS positions
FROM p GROUP BY 1, 2"""


def ranked_search_bm25(
    complaints: DataFrame, query: str = "pothole road crack", k: int = 20, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Top k current complaints for a query by BM25 over detail tokens."""
    d = _docs(complaints).select("complaint_id", F.coalesce("tok", F.array().cast("array<string>")).alias("tok"))
    d = d.withColumn("dl", F.size("tok"))
    stats = d.agg(F.count("*").alias("N"), F.avg("dl").alias("avgdl")).withColumn("_one", F.lit(1))
    q = _query_tokens(query)
    per = d.select("complaint_id", "dl", F.explode(q).alias("t"), "tok").select(
        "complaint_id", "dl", "t", F.size(F.filter("tok", lambda x: x == F.col("t"))).alias("tf")
    ).where(F.col("tf") > 0)
    df_t = per.groupBy("t").agg(F.count("*").alias("df"))
    # N and avgdl are one aggregated row, attached by a constant key
    per = per.join(df_t, "t").withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
    idf = F.log(1 + (F.col("N") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    term = idf * F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * (1 - b + b * F.col("dl") / F.col("avgdl")))
    scores = per.groupBy("complaint_id").agg(F.sum(term).alias("score")).where(F.col("score") > 0)
    top = scores.orderBy(F.desc("score"), "complaint_id").limit(k)
    w = Window.orderBy(F.desc("score"), "complaint_id")
    # the window runs over the k rows of the result only
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "complaint_id", "score")


def run_ranked_search_bm25(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranked_search_bm25(Tables(spark, base_dir).complaints)


RANKED_SEARCH_BM25_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + f""",
d AS (SELECT complaint_id, coalesce({_sql_tokens("detail")}, []) AS tok FROM cur),
s AS (SELECT count(*) AS n, avg(len(tok)) AS avgdl FROM d),
q AS (SELECT unnest(['pothole', 'road', 'crack']) AS t),
p AS (SELECT d.complaint_id, len(d.tok) AS dl, q.t, len(list_filter(d.tok, lambda x: x = q.t)) AS tf FROM d, q),
p2 AS (SELECT * FROM p WHERE tf > 0),
f AS (SELECT t, count(*) AS df FROM p2 GROUP BY 1),
sc AS (SELECT p2.complaint_id,
              sum(ln(1 + (s.n - f.df + 0.5) / (f.df + 0.5)) * p2.tf * 2.2
                  / (p2.tf + 1.2 * (1 - 0.75 + 0.75 * p2.dl / s.avgdl))) AS score
       FROM p2 JOIN f ON p2.t = f.t, s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, complaint_id) AS INTEGER) AS rank, complaint_id, score
FROM sc WHERE score > 0 ORDER BY score DESC, complaint_id LIMIT 20"""


# --------------------------------------------------------------- similarity


def trigrams(text: Column) -> Column:
    """Trigram set of a text: lower-cased words padded with two spaces
    before and one after, all 3-character substrings, as a distinct array."""
    words = F.filter(F.split(F.lower(text), WORD_SPLIT), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded, lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3))
    )
    return F.array_distinct(F.flatten(grams))


def trigram_similarity_join(complaints: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of complaints in the same tenant and (trimmed) district whose
    detail texts have trigram Jaccard similarity >= threshold."""
    cur = current_complaints(complaints).select(
        "complaint_id", "tenant_id", trimmed_district().alias("district"), trigrams(F.coalesce("detail", F.lit(""))).alias("g")
    )
    pairs = jaccard_self_join(cur, "complaint_id", "g", threshold, ["tenant_id", "district"])
    return pairs.select(
        F.col("a_complaint_id").alias("complaint_a"), F.col("b_complaint_id").alias("complaint_b"), "similarity"
    )


def run_trigram_similarity_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return trigram_similarity_join(Tables(spark, base_dir).complaints)


def shingles(tok: Column, n: int = 3) -> Column:
    """Distinct n-token shingles; shorter texts give one shingle of all tokens.

    The token array is zipped with its shifted copies, so the lambdas only
    touch the zipped elements: the tokeniser runs a fixed number of times
    per row, not once per shingle.
    """
    shifted = [tok] + [F.slice(tok, k + 1, 1 << 30) for k in range(1, n)]
    zipped = F.arrays_zip(*shifted)
    fields = [str(k) for k in range(n)]
    complete = F.filter(zipped, lambda x: x[fields[-1]].isNotNull())
    grams = F.transform(complete, lambda x: F.concat_ws(" ", *[x[f] for f in fields]))
    return F.array_distinct(F.when(F.size(grams) > 0, grams).otherwise(F.array(F.array_join(tok, " "))))


def near_duplicate_complaints(complaints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of current complaints (any tenant) whose 3-token shingle
    sets have Jaccard >= threshold, found exactly by prefix filtering."""
    # filter on the raw text: a filter on the token array would re-run the tokeniser
    cur = current_complaints(complaints).where(F.col("detail").isNotNull())
    d = cur.select("complaint_id", shingles(tokens(F.col("detail"))).alias("sh"))
    pairs = jaccard_self_join(d, "complaint_id", "sh", threshold)
    return pairs.select(
        F.col("a_complaint_id").alias("complaint_a"), F.col("b_complaint_id").alias("complaint_b"),
        F.col("similarity").alias("jaccard"),
    )


def run_near_duplicate_complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicate_complaints(Tables(spark, base_dir).complaints)


# ----------------------------------------------------------------- keywords


def keyword_extract_tfidf(complaints: DataFrame, k: int = 5, min_len: int = 2) -> DataFrame:
    """Top k tf-idf keywords of each current complaint's detail."""
    d = _docs(complaints).select("complaint_id", F.filter("tok", lambda t: F.length(t) >= min_len).alias("tok"))
    n_docs = d.agg(F.count("*").alias("N")).withColumn("_one", F.lit(1))
    d = d.withColumn("_len", F.size("tok"))
    tf = d.select("complaint_id", "_len", F.explode("tok").alias("keyword")).groupBy(
        "complaint_id", "_len", "keyword").agg(F.count("*").alias("_c"))
    tf = materialize(tf, "term-counts")
    dfreq = tf.groupBy("keyword").agg(F.count("*").alias("_df"))
    x = skewed_join(tf, dfreq, "keyword").withColumn("_one", F.lit(1)).join(F.broadcast(n_docs), "_one")
    weight = (F.col("_c") / F.col("_len")) * F.log(F.col("N") / F.col("_df"))
    x = x.withColumn("weight", weight.cast("double"))
    w = Window.partitionBy("complaint_id").orderBy(F.desc("weight"), "keyword")
    return x.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "complaint_id", F.col("rank").cast("int"), "keyword", "weight"
    )


def run_keyword_extract_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyword_extract_tfidf(Tables(spark, base_dir).complaints)


KEYWORD_EXTRACT_TFIDF_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + f""",
d AS (SELECT complaint_id, list_filter({_sql_tokens("detail")}, lambda t: length(t) >= 2) AS tok FROM cur),
n AS (SELECT count(*) AS n FROM d),
e AS (SELECT complaint_id, len(tok) AS l, unnest(tok) AS keyword FROM d),
tf AS (SELECT complaint_id, l, keyword, count(*) AS c FROM e GROUP BY 1, 2, 3),
df AS (SELECT keyword, count(*) AS df FROM tf GROUP BY 1),
x AS (SELECT tf.complaint_id, tf.keyword, (tf.c / tf.l) * ln((SELECT n FROM n) / df.df) AS weight
      FROM tf JOIN df USING (keyword))
SELECT complaint_id, CAST(r AS INTEGER) AS rank, keyword, weight
FROM (SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY weight DESC, keyword) AS r FROM x)
WHERE r <= 5"""


def token_script(t: Column) -> Column:
    """'thai', 'digit', 'latin' or 'other' for a token."""
    # the Thai block is U+0E00..U+0E7F, written here as its two end characters
    return (
        F.when(t.rlike("[฀-๿]"), "thai")
        .when(t.rlike(r"^\p{Nd}+$"), "digit")
        .when(t.rlike("[A-Za-z]"), "latin")
        .otherwise("other")
    )


def text_token_stats(complaints: DataFrame) -> DataFrame:
    """Token counts, distinct tokens, complaints, mean length and distinct
    character bigrams per tenant and script.

    Equal tokens are counted together first; all other numbers come from these
    counts, so no token row is read or shuffled twice. In how many complaints a
    script occurs is known before their tokens are opened."""
    d = materialize(_docs(complaints).select("tenant_id", "tok"), "token-lists")
    keys = ["tenant_id", "script"]
    holding = d.select("tenant_id", F.explode(F.array_distinct(F.transform("tok", token_script))).alias("script")).groupBy(*keys).agg(
        F.count("*").alias("complaints"))
    each = d.select("tenant_id", F.explode("tok").alias("token")).groupBy("tenant_id", "token").agg(F.count("*").alias("n"))
    each = materialize(each.withColumn("script", token_script(F.col("token"))).withColumn("_len", F.length("token")), "token-counts")
    stats = each.groupBy(*keys).agg(
        F.sum("n").alias("tokens"), F.count("*").alias("distinct_tokens"), (F.sum(F.col("n") * F.col("_len")) / F.sum("n")).alias("mean_chars"))
    pairs = F.transform(F.sequence(F.lit(1), F.col("_len") - 1), lambda i: F.substring("token", i, 2))
    bigrams = each.where("_len >= 2").select(*keys, F.explode(pairs).alias("bigram")).distinct().groupBy(*keys).agg(F.count("*").alias("bigrams"))
    return stats.join(holding, keys).join(bigrams, keys, "left").select(
        *keys, "tokens", "distinct_tokens", "complaints", "mean_chars", F.coalesce("bigrams", F.lit(0)).cast("long").alias("bigrams"))


def run_text_token_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_token_stats(Tables(spark, base_dir).complaints)


TEXT_TOKEN_STATS_SQL = "WITH " + CURRENT_COMPLAINTS_SQL + f""",
t AS (SELECT tenant_id, complaint_id, unnest({_sql_tokens("detail")}) AS token FROM cur),
s AS (SELECT *, CASE WHEN regexp_matches(token, '[฀-๿]') THEN 'thai'
                     WHEN regexp_full_match(token, '\\p{{Nd}}+') THEN 'digit'
                     WHEN regexp_matches(token, '[A-Za-z]') THEN 'latin' ELSE 'other' END AS script FROM t),
b AS (SELECT tenant_id, script, count(DISTINCT substring(token, i, 2)) AS bigrams
      FROM (SELECT DISTINCT tenant_id, script, token FROM s) x, generate_series(1, length(token) - 1) AS g(i)
      GROUP BY 1, 2)
SELECT s.tenant_id, s.script, count(*) AS tokens, count(DISTINCT token) AS distinct_tokens,
       count(DISTINCT complaint_id) AS complaints, avg(length(token)) AS mean_chars,
       CAST(coalesce(any_value(b.bigrams), 0) AS BIGINT) AS bigrams
FROM s LEFT JOIN b ON s.tenant_id = b.tenant_id AND s.script = b.script GROUP BY 1, 2"""

