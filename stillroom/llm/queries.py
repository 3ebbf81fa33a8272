"""Report queries that apply the operators to the ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.sql import literal
from stillroom.llm import (
    collocations,
    licenses,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)
from stillroom.llm.byte_bpe import ByteBpe
from stillroom.llm.frames import TEXT_OR_EMPTY
from stillroom.llm.language_model import LanguageModel
from stillroom.llm.license_rules import BASE_RULES, RULES
from stillroom.llm.token_alignment import Alignment, load_tokenizers
from stillroom.llm.token_store import TokenStore
from stillroom.llm.tokenizer import DocumentTokenizer, vocabulary_path
from stillroom.sources import files
from stillroom.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
N_SHARDS = 24


def _is_held_out(n_folds: int) -> str:
    """Build a SQL predicate that selects the one fold held out from training."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> 2)"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def load_corpus_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentTokenizer:
    """Load the tokenizer used to store and pack the corpus."""
    return DocumentTokenizer.load(spark, vocabulary_path(TOKENIZER_FILE, tokenizer_dir))


def fit_corpus_classifier(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityClassifier:
    """Fit the quality classifier on three quarters of the ``labels`` table."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {_is_held_out(4)}")
    return quality_classifier.fit(_documents(spark, data_dir), labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    groups = simhash.find_near_duplicates(_documents(spark, data_dir))
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels and score every document."""
    scored = fit_corpus_classifier(spark, data_dir).score(_documents(spark, data_dir))
    return scored.selectExpr(
        "doc_id", f"{_is_held_out(4)} AS held_out", "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning digests to verify that the round trip is lossless."""
    tokenizer = ByteBpe.load(spark, vocabulary_path(RANKS_FILE, tokenizer_dir))
    return tokenizer.round_trip(_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's metrics and failed rules. Base rules are length and repeated phrases."""
    return quality_rules.evaluate_rules(_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('length', 'repeated_phrases')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as an indexed token store, and read it all back through the index."""
    path = f"{files.output_dir(spark, out_dir)}/tokens"
    TokenStore.write(
        _documents(spark, data_dir), path, load_corpus_tokenizer(spark, tokenizer_dir)
    )
    documents = TokenStore.open(spark, path).read(spark)
    return documents.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent language model on six sevenths of the corpus, and score every document."""
    model, scores = LanguageModel.fit_and_score(
        _documents(spark, data_dir), _is_held_out(7)
    )
    train_tokens = f"{literal(model.counts.n_tokens)} AS train_tokens"
    return scores.selectExpr(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    pieces = packing.cut(
        _documents(spark, data_dir), load_corpus_tokenizer(spark, tokenizer_dir)
    )
    return packing.pack(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII spans and list all spans, obfuscated or not."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    spans_df = personal_data.find(_documents(spark, data_dir))
    spans_df = spans_df.selectExpr(
        "doc_id", "spans", "filter(spans, s -> NOT s.disguised) AS plain"
    )
    counts = [
        f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in personal_data.KINDS
    ]
    digest = f"sha2({format_spans('plain')}, 256) AS base_sha256"
    return spans_df.selectExpr(
        "doc_id", *counts, digest, f"{format_spans('spans')} AS spans"
    )


def shard_assignments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Assign documents to shards balanced by byte size; a rerun in ``out_dir`` rebalances them."""
    sized_df = sharding.with_size(_documents(spark, data_dir))
    records = files.stage_as_parquet(
        sized_df.selectExpr("doc_id", "size", f"crc32({TEXT_OR_EMPTY}) AS text_crc32")
    )
    slot_map = sharding.rebalance(
        records, f"{files.output_dir(spark, out_dir)}/slot_map", n_shards
    )
    return sharding.assign_positions(records, slot_map).selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences stated in each document. The three base phrases are always reported."""
    base_rule_ids = ", ".join(str(RULES.index(rule)) for rule in BASE_RULES)
    base_expr = (
        f"filter(detections, found -> found.rule_no IN ({base_rule_ids})) AS base"
    )
    return (
        licenses.detect_licenses(_documents(spark, data_dir))
        .selectExpr("*", base_expr)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "bigint(array_min(base.start)) AS first_word",
            "bigint(array_max(base.start)) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
            "score",
        )
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent phrases with the strongest word association in each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def tokenizer_agreement(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on each text and report the corpus frequency of its alignment links."""
    paths = (
        vocabulary_path(name, tokenizer_dir) for name in (TOKENIZER_FILE, PIECES_FILE)
    )
    digest = "if(groups = '', '', sha2(groups, 256))"
    alignment = Alignment.of(
        _documents(spark, data_dir), load_tokenizers(spark, *paths), digest
    )
    return alignment.documents().withColumnRenamed("groups", "groups_sha256")
