"""Predefined queries that run the corpus operators on a folder of tables. Each takes ``(spark, folder)``.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``), ``benchmark``
(``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``,
``label``). Where a query can be expressed in SQL, the adjacent constant holds a brute-force DuckDB reference query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.llm.bpe import round_trip
from branchbook.llm.decontamination import mark_contamination
from branchbook.llm.embedding_dedup import mark_similar_vectors
from branchbook.llm.line_dedup import remove_similar_lines
from branchbook.llm.main_text import extract_main_text
from branchbook.llm.minhash import MinMaxHash, mark_near_duplicates
from branchbook.llm.pieces import get_tokenizer_path
from branchbook.llm.quality import QualityModel, fit_quality_model, score_quality
from branchbook.llm.surrogates import replace_with_surrogates
from branchbook.llm.token_store import TokenStore
from branchbook.sources.scratch import create_scratch_folder

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"

# Spark redacts config keys containing "secret" in logs. Set this for real data, because the default key is public.
SURROGATE_KEY_SETTING = "spark.branchbook.surrogateSecret"
_TRIAL_KEY = "for trials only"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``, with all its columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train a quality model on the folder's labels, excluding the 20% held out for evaluation."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return fit_quality_model(documents, labels.where(f"NOT {IS_HELD_OUT}"))


def _components_sql(nodes: str) -> str:
    """Return CTEs that compute ``components(node, component_id)`` for ``nodes`` from symmetric ``links(a, b)``."""
    return f"""reached AS (SELECT node, node AS other FROM ({nodes}) AS nodes(node)
            UNION SELECT node, b FROM reached JOIN links ON other = a),
components AS (SELECT node, min(other) AS component_id FROM reached GROUP BY node)"""


EMBEDDING_NEAR_DEDUP_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.label = y.label AND x.vec_id != y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.98 END),
{_components_sql("SELECT vec_id FROM embeddings")}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id, vec_id = component_id AS kept
FROM embeddings JOIN components ON node = vec_id"""


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.98, and mark each component's smallest id as kept."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    return mark_similar_vectors(vectors).select(
        "vec_id", "n_links", "component_id", "kept"
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{}')"""

BENCHMARK_DECONTAMINATION_SQL = r"""
WITH texts AS (SELECT row_number() OVER () AS row_id, doc_id, {words} AS words FROM documents),
items AS (SELECT item_id, {words} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (SELECT DISTINCT item_id, n, array_to_string(words[start : start + n - 1], ' ') AS phrase
            FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS start FROM items WHERE n > 0)),
runs AS (SELECT row_id, n, unnest([{{'start': start, 'phrase': array_to_string(words[start : start + n - 1], ' ')}}
                                   FOR start IN range(1, len(words) - n + 2)], recursive := true)
         FROM texts, (SELECT DISTINCT n FROM windows)),
hits AS (SELECT row_id, item_id, unnest(range(start, start + n)) AS place FROM runs JOIN windows USING (n, phrase))
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_id) GROUP BY row_id""".format(
    words=_WORDS_SQL.format(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and return a digest of the matched item ids."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_contamination(
        documents, read_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(array_size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, and flag whether its label was held out from training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(documents, train_quality_model(documents, folder)).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def wavelet_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tokenized corpus as wavelet matrices, and read back each document's offset, length and checksum."""
    store = TokenStore(spark, create_scratch_folder(spark, "tokens"))
    store.write(
        read_table(spark, folder, "documents"),
        get_tokenizer_path(VOCABULARY),
        END_OF_DOCUMENT,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in every document's text with surrogate values."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, _TRIAL_KEY).encode()
    return replace_with_surrogates(
        read_table(spark, folder, "documents").select("doc_id", "text"), secret_key
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that have at least 80% word overlap with an earlier line from every document's text."""
    return remove_similar_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def streaming_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and of the decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return round_trip(
        documents, get_tokenizer_path(VOCABULARY), packed=True
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, removing the surrounding boilerplate."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


MINHASH_NEAR_DEDUP_SQL = """
WITH RECURSIVE texts AS (SELECT doc_id, {words} AS words FROM documents),
sets AS (SELECT doc_id, IF(len(words) < 2, words,
                           list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingles
         FROM texts),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM elements x JOIN elements y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
{components}
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN components ON node = doc_id""".format(
    words=_WORDS_SQL.format(r"[^\x20\x09-\x0D]+"),
    components=_components_sql("SELECT doc_id FROM documents"),
)


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity >= 0.8, and mark each component's smallest id as kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    marked_documents = mark_near_duplicates(documents, MinMaxHash(shingle_words=2))
    return marked_documents.select("doc_id", "n_shingles", "component_id", "kept")
