"""Corpus processing jobs. Each reads full tables from a data directory, and most return one row per input row."""

import hashlib
import os
from decimal import Decimal
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    transform,
)

from riskloom.functions.columns import constant_array
from riskloom.llm import (
    bpe,
    decontamination,
    licenses,
    quality,
    secret_scan,
    sharding,
    url_filter,
    wordpiece,
)
from riskloom.llm.clustering import VectorSpace, assign_clusters, fit_centroids
from riskloom.llm.frames import join_side, unique_column_name, text_or_empty
from riskloom.llm.jaccard.join import find_similarity_groups
from riskloom.llm.jaccard.metric import SimilarityConfig
from riskloom.llm.phrases.collocations import mine_collocations
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.llm.url_rules import ALLOW, BLOCK, UrlRule
from riskloom.llm.warc.normalise import list_archives, normalise_archives
from riskloom.runtime import checkpoint, spread
from riskloom.sources.output import Output
from riskloom.sources.tables import read_table

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 3, percent: int = 90
) -> DataFrame:
    """Group exact and near-duplicate documents whose word shingles have at least ``percent`` Jaccard similarity."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width, percent)
    )


def normalise_web_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite each WARC file in ``data_dir`` with one gzip member per record and an index. Return one row per file."""
    return normalise_archives(
        list_archives(spark, data_dir), Output(spark, output_dir).path("archives")
    )


def document_licenses(
    spark: SparkSession, data_dir: str, min_dice: float = 0.8
) -> DataFrame:
    """Return each document's best-matching licence, its Dice coefficient and all detected licences."""
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), min_dice=min_dice
    )
    best = get("licenses", 0)
    names = array_join("licenses.license", ",")
    return scanned.select(
        "doc_id",
        best.license.alias("license"),
        best.dice.alias("dice"),
        names.alias("licenses"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: tuple = URL_RULES,
    block_above: float = 0.5,
) -> DataFrame:
    """Allow or block each page by (verdict, host, path) rules, falling back to language models trained from them."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        pages, [UrlRule(*rule) for rule in rules], block_above=block_above
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "url_score", "block_probability"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's greedy WordPiece tokens using a SentencePiece vocabulary, to size a training mix."""
    vocabulary = wordpiece.load_sentencepiece_vocabulary(
        tokenizer or _tokenizer_path("piece_bpe_32k.model")
    )
    return wordpiece.count_tokens(_read_texts(spark, data_dir), vocabulary).select(
        "doc_id", "token_counts.*"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the three base kinds.

    The ledger is persisted in ``output_dir``, so later runs using that directory scan only new texts and changed rules.
    """
    ledger = secret_scan.SecretLedger(
        spark, Output(spark, output_dir).path("secret_ledger")
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return ledger.find(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards with equal row counts, clustered by language, source and size.

    Files are written to the ``shards`` subdirectory of ``output_dir``, which must not exist yet, and the result is read
    back from them. ``size`` is the byte size of the text plus its ID, and ``text_crc32`` lets readers verify a shard.
    ``law`` records that shards are balanced by row count. Adding a shard moves every boundary under this strategy, so
    ``grown_shard`` is always null.

    Null text is treated as empty, long texts are not truncated, and an empty table produces no rows. If the input
    already has a ``size`` column, the files preserve it and store the computed size as ``size_``.
    """
    content = text_or_empty().cast("binary")
    shard_dir = Output(spark, output_dir).path("shards")
    size = length(content).cast("long") + 8
    documents = read_table(spark, data_dir, "documents")
    size_column = unique_column_name(documents, "size")
    sharding.write_shards(
        documents.withColumn(size_column, size),
        shard_dir,
        ["lang", "source", size_column],
        shards,
    )
    sharded = sharding.read_shards(spark, shard_dir, documents.schema).withColumns(
        {
            "size": size,
            "text_crc32": crc32(content),
            "law": lit("rows"),
            "grown_shard": lit(None).cast("int"),
        }
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "curve_index",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and thresholds fitted per language and source."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the documents containing benchmark items, with the item IDs and the minimum edit distance.

    ``short_item_ids`` is the subset of items short enough to have matched by chance.
    """
    scanned = decontamination.find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    contaminated = checkpoint(scanned.select("doc_id", "leaks")).filter(
        F.size("leaks") > 0
    )
    return contaminated.select(
        "doc_id",
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("edits"),
        F.filter("leaks", lambda leak: leak.short).item_id.alias("short_item_ids"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    vocabulary = load_bpe_vocabulary(tokenizer)

    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(results: pa.Array) -> pa.Array:
        id_lists, decoded_texts = results.flatten()
        ids = id_lists.values.to_numpy().astype("<u4")
        spans = list(pairwise(id_lists.offsets.tolist()))
        columns = {
            "n_tokens": [stop - start for start, stop in spans],
            "ids_sha256": [
                hashlib.sha256(ids[start:stop]).hexdigest() for start, stop in spans
            ],
            "decoded_sha256": [
                hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded_texts
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    hashed = _read_texts(spark, data_dir).withColumn(
        "digests", compute_digests(bpe.round_trip_column(vocabulary))
    )
    return hashed.select("doc_id", "digests.*")


def collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 30,
    max_words: int = 4,
    top: int = 2000,
) -> DataFrame:
    """Return the top collocations per language by association score, to find fixed expressions and boilerplate."""
    return mine_collocations(
        read_table(spark, data_dir, "documents"), min_count, max_words, top=top
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, prior: float | None = None
) -> DataFrame:
    """Score each document for toxicity, using the confirmed toxic documents in ``labels`` as positive examples.

    20% of documents, selected by ID hash, are ``held_out``: neither their labels nor their texts are used in training.
    """
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    scored = score_toxicity(
        _read_texts(spark, data_dir),
        fit_toxicity(documents.filter(~held_out), labels, prior),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 40,
    iterations: int = 5,
    dimensions: int = 64,
) -> DataFrame:
    """Cluster valid embeddings with exact k-means to identify corpus topics and measure their cohesion.

    ``cluster_inertia`` and ``inertia`` are the per-cluster and overall sums of squared distances; each is null on
    64-bit overflow. ``centroid_sha256`` is the hash of the centroid's comma-separated components.
    """
    space = VectorSpace(dimensions=dimensions)
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", space.column
    )
    centroids = fit_centroids(embeddings, space, clusters, iterations)
    assigned = checkpoint(
        assign_clusters(embeddings, centroids).drop(space.column)
    ).filter("cluster IS NOT NULL")

    # An overflowed distance is null; substitute 2**63 so that the sums containing it overflow too.
    distance = coalesce(col("distance").cast("decimal(20, 0)"), lit(Decimal(2**63)))
    cluster_totals = join_side(
        assigned.groupBy("cluster").agg(F.sum(distance).alias("total")), 24
    )
    digests = (
        hashlib.sha256(",".join(map(str, point)).encode()).hexdigest()
        for point in centroids.points.tolist()
    )
    return assigned.join(cluster_totals, "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        col("total").try_cast("long").alias("cluster_inertia"),
        cluster_totals.agg(F.sum("total").try_cast("long")).scalar().alias("inertia"),
        constant_array(digests, "string")[col("cluster")].alias("centroid_sha256"),
    )


def load_bpe_vocabulary(tokenizer: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer``, defaulting to the byte-level BPE file in ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(tokenizer or _tokenizer_path("byte_bpe_50k.json"))


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
