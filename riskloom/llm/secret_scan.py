"""Incremental secret scanning over every version of every file, using only DataFrame functions.

Each text is identified by its SHA-256 hash (its *blob*) and each rule by a hash of its definition (its *version*). A
ledger records which (blob, rule version) pairs have been scanned, along with their findings. A run scans only the
pairs missing from the ledger, once each regardless of how many paths share the blob, and joins the findings back to
all of those paths. The ledger stores offsets, never the secrets themselves.
"""

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    encode,
    flatten,
    inline,
    inline_outer,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from riskloom.llm.frames import (
    MaterializedTable,
    bind,
    unique_column_name,
    text_or_empty,
)
from riskloom.llm.lookups import LookupTable
from riskloom.sources import files

_LEDGER_SCHEMA = "blob binary, rule_versions array<bigint>, findings array<struct<rule_version: bigint, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    Matches whose capture ``group`` is shorter than ``min_chars`` are ignored. The pattern must not match the empty
    string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule definition. Changing the rule causes every blob to be rescanned with it."""
        definition = f"{self.kind}\n{self.group}\n{self.min_chars}\n{self.pattern}"
        return int.from_bytes(
            hashlib.sha256(definition.encode()).digest()[:8], signed=True
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Publicly documented credential formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


class SecretLedger:
    """Scan results persisted in one folder. Concurrent writers are not supported.

    Each ledger row stores the rule versions that a blob was scanned with together with their findings, so an
    interrupted run never leaves a pair marked as scanned without its result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if len({rule.kind for rule in rules}) != len(rules) or not rules:
            raise ValueError("give at least one rule, and each a kind of its own")
        self.spark = spark
        self.folder = folder
        self.rules = rules

    def entries(self) -> DataFrame:
        """Read the current ledger: ``blob``, ``rule_versions`` and ``findings``."""
        paths = [self.folder] if files.exists(self.spark, self.folder) else []
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def unseen(self, file_versions: DataFrame) -> DataFrame:
        """Return each ``blob`` in ``file_versions`` that needs scanning, with its missing ``rule_versions``."""
        input_blobs_df = file_versions.select(_blob().alias("blob"))
        combined_df = input_blobs_df.unionByName(
            self.entries().drop("findings"), allowMissingColumns=True
        )
        missing_versions = array_except(
            self._rule_versions(), flatten(collect_set("rule_versions"))
        )
        is_present = bool_or(isnull("rule_versions"))
        blobs_df = combined_df.groupBy("blob").agg(
            missing_versions.alias("rule_versions"), is_present.alias("is_present")
        )
        return blobs_df.filter(col("is_present") & (size("rule_versions") > 0)).drop(
            "is_present"
        )

    def update(self, file_versions: DataFrame) -> None:
        """Scan the unseen (blob, rule version) pairs and append the results to the ledger."""
        pending = MaterializedTable.of(
            self.unseen(file_versions), 48 + 8 * len(self.rules)
        )
        if not pending.count:
            return
        texts_df = file_versions.select(
            _blob().alias("blob"), text_or_empty().alias("text")
        )
        # Without a ledger every text needs scanning, so the lookup would filter nothing out.
        if files.exists(self.spark, self.folder):
            texts_df = LookupTable(pending, "blob").candidates(texts_df)
        # Duplicates are dropped map-side, so a blob is shuffled once per task however many paths share it.
        deduplicated_df = texts_df.dropDuplicates(["blob"])
        self._scan(
            deduplicated_df.join(pending.rows.hint("merge"), "blob")
        ).write.parquet(self.folder, "append")

    def find(
        self, file_versions: DataFrame, output_column: str = "secrets"
    ) -> DataFrame:
        """Update the ledger and add each row's secrets as an array of ``kind``, ``start`` and ``end`` structs.

        ``file_versions`` must have a ``text`` column. Other columns, such as path and commit, pass through, except
        that an existing ``output_column`` is replaced. Offsets are in code points of the full text, end-exclusive.
        Secrets are sorted by start, with ties broken by rule order. A null text is treated as empty and gets an
        empty array. Duplicate rows each get the array, and empty input gives an empty result.
        """
        self.update(file_versions)
        blob_column = unique_column_name(file_versions, f"{output_column}_blob")
        findings_column = unique_column_name(file_versions, f"{output_column}_found")
        lookup = LookupTable(
            MaterializedTable.of(
                self._findings().toDF(blob_column, findings_column),
                48 + 64 * size(findings_column),
            ),
            blob_column,
        )
        return (
            lookup.join(file_versions, _blob(), "left")
            .withColumn(output_column, coalesce(findings_column, array()))
            .drop(findings_column)
        )

    def redact(
        self,
        file_versions: DataFrame,
        mask: str = "[REDACTED]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Replace each run of adjacent or overlapping secrets with one ``mask``, keeping all rows and columns.

        If the input has ``length_column``, it is recomputed for the redacted rows.
        """
        secrets_column = unique_column_name(file_versions, "secrets")

        def replace_if_found(replacement: Column, column_name: str) -> Column:
            return when(size(secrets_column) > 0, replacement).otherwise(
                col(column_name)
            )

        redacted_df = self.find(file_versions, secrets_column).withColumn(
            "text", replace_if_found(_mask_secrets(col(secrets_column), mask), "text")
        )
        if length_column in file_versions.columns:
            redacted_df = redacted_df.withColumn(
                length_column, replace_if_found(length("text"), length_column)
            )
        return redacted_df.drop(secrets_column)

    def _rule_versions(self) -> Column:
        return lit([rule.version for rule in self.rules]).cast("array<bigint>")

    def _scan(self, pending_df: DataFrame) -> DataFrame:
        """Scan pending blobs into ledger rows. A match's end offset is the running sum of gap and match lengths."""
        matches_df = pending_df.select(
            "blob",
            "rule_versions",
            inline_outer(concat(*map(_find_matches, self.rules))),
        )
        end_offset = F.sum("advance").over(
            Window.partitionBy("blob", "rule_version").orderBy("number")
        )
        finding = struct(
            "rule_version", (col("end") - col("length")).alias("start"), "end"
        )
        findings = collect_list(when(col("long_enough"), finding))
        return (
            matches_df.withColumn("end", end_offset)
            .groupBy("blob", "rule_versions")
            .agg(findings.alias("findings"))
        )

    def _findings(self) -> DataFrame:
        """Return the blobs that contain secrets under the current rules, each with its sorted findings."""
        kinds = lit([rule.kind for rule in self.rules])
        current_findings_df = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn(
                "rule", array_position(self._rule_versions(), col("rule_version")) - 1
            )
            .filter(col("rule") >= 0)
        )
        sorted_spans = sort_array(collect_set(struct("start", "rule", "end")))

        def to_secret_struct(span: Column) -> Column:
            return struct(
                kinds[span.rule].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            )

        return current_findings_df.groupBy("blob").agg(
            transform(sorted_spans, to_secret_struct)
        )


def _blob() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_matches(rule: SecretRule) -> Column:
    """Find a rule's matches in a blob pending for it, each with the distance from the previous match's end."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).cast("long").alias("rule_version"),
            index.alias("number"),
            (length(part.gap) + length(part.match)).alias("advance"),
            length(part.match).alias("length"),
            (length(part.value) >= rule.min_chars).alias("long_enough"),
        )

    should_extract = array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return when(should_extract, transform(parts, to_match_struct)).otherwise(array())


def _mask_secrets(secrets: Column, mask: str) -> Column:
    """Replace the secret spans in ``text`` with ``mask``, merging adjacent and overlapping spans.

    With starts and ends sorted independently, text is kept exactly where an end precedes the next start. Segments
    are sliced from UTF-32, whose fixed width avoids scanning from the start of the text to find an offset.
    """
    text = col("text")
    gaps = arrays_zip(
        array_prepend(sort_array(secrets.end), 0).alias("first"),
        array_append(secrets.start, length(text).cast("long")).alias("stop"),
    )
    unmasked_gaps = F.filter(
        gaps,
        lambda gap, index: (gap.first < gap.stop)
        | (index == 0)
        | (index == size(secrets)),
    )
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def extract_segment(utf32_text: Column, gap: Column) -> Column:
        segment_bytes = substring(
            utf32_text, 4 * gap.first + 1, 4 * (gap.stop - gap.first)
        )
        return decode(concat(byte_order_mark, segment_bytes), "UTF-32")

    segments = bind(
        encode(text, "UTF-32"),
        lambda utf32_text: transform(
            unmasked_gaps, lambda gap: extract_segment(utf32_text, gap)
        ),
    )
    return array_join(segments, mask)
