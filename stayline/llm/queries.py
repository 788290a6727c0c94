"""Predefined reports over a corpus folder containing ``documents``, ``labels`` and ``benchmark`` as Parquet.

Each report applies one operator to all documents and returns one row per document. Large outputs, such as texts
and token ids, are returned as SHA-256 digests so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import aliased_columns
from stayline.llm import (
    alignment,
    bottom_k,
    byte_bpe,
    decontamination,
    encoders,
    languages,
    pii,
    quality,
    secret_scan,
    spotsigs,
    substrings,
    token_counts,
    toxicity,
)
from stayline.llm.corpus import (
    is_held_out,
    read_documents,
    read_table,
    read_tokenizer,
    get_tokenizer_path,
)
from stayline.llm.naive_bayes import get_labelled_texts
from stayline.llm.spans import Rule, with_spans

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_JSON_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"


def similar_pages(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a cluster of documents with similar body text, ignoring case and boilerplate."""
    return spotsigs.similar_documents(read_documents(spark, folder), threshold)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report emails, IP addresses, card numbers and phone numbers: counts of direct rule matches, and all spans."""
    return _build_span_report(
        pii.find_personal_data(read_documents(spark, folder)), pii.RULES
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts of password assignments, access keys and hex strings, and all spans including the tagger's."""
    scanned = with_spans(
        read_documents(spark, folder), secret_scan.bootstrap_secret_scanner()
    )
    return _build_span_report(scanned, secret_scan.RULES)


def _build_span_report(scanned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def format_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    plain_spans = "filter(spans, span -> span.plain)"
    counts = {
        f"n_{rule.kind}": f"BIGINT(size(filter({plain_spans}, span -> span.kind = '{rule.kind}')))"
        for rule in rules
    }
    return scanned.select(
        "doc_id",
        *aliased_columns(
            **counts,
            base_sha256=f"sha2({format_spans(plain_spans)}, 256)",
            spans=format_spans("spans"),
        ),
    )


def load_byte_vocabulary(tokenizer_folder: str | None = None) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary(
        byte_bpe.parse_ranks(read_tokenizer(BYTE_BPE_FILE, tokenizer_folder))
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each text's token count, with digests of the token ids and of the decoded bytes."""
    return byte_bpe.round_trip(
        read_documents(spark, folder), load_byte_vocabulary(tokenizer_folder)
    ).select(
        "doc_id",
        *aliased_columns(
            n_tokens="BIGINT(size(token_ids))",
            ids_sha256="sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def token_budget(
    spark: SparkSession,
    folder: str,
    limit: int = 2048,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Report each text's size in bytes and tokens, and whether it exceeds a context window of ``limit`` tokens."""
    counter = token_counts.PrefixTokenCounter(
        read_tokenizer(WORD_BPE_FILE, tokenizer_folder)
    )
    num_tokens = token_counts.token_count().cast("bigint")
    return token_counts.with_prefix_counts(
        read_documents(spark, folder), counter
    ).select(
        "doc_id",
        *aliased_columns(n_bytes="BIGINT(coalesce(octet_length(text), 0))"),
        num_tokens.alias("n_tokens"),
        (num_tokens > limit).alias("over_limit"),
    )


def repeated_passages(
    spark: SparkSession, folder: str, window_words: int = 35
) -> DataFrame:
    """Report how many words of each text fall in a duplicated window, with a digest of the remaining words."""
    normalized_text = (
        r"trim(regexp_replace(kept_text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    )
    cleaned = substrings.remove_repeats(read_documents(spark, folder), window_words)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        *aliased_columns(kept_sha256=f"sha2({normalized_text}, 256)"),
    )


def near_duplicates(
    spark: SparkSession, folder: str, threshold: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the copy to keep."""
    return bottom_k.near_duplicates(
        read_documents(spark, folder), bottom_k.BottomK(threshold)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items or a prompt, with matches as item_id:start:end:edits."""
    contamination = decontamination.detect_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    matches_sql = "array_join(transform(matches, m -> concat_ws(':', m.item_id, m.start, m.end, m.edits)), ',')"
    summary_cols = aliased_columns(
        n_items="BIGINT(size(matches))",
        matches=matches_sql,
        has_prompt="size(prompts) > 0",
    )
    return contamination.select("doc_id", "contaminated", *summary_cols)


def read_training_texts(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Read the texts that have the given label, excluding the held-out split."""
    docs, labels = (
        read_table(spark, folder, name).filter(~is_held_out())
        for name in ("documents", "labels")
    )
    return get_labelled_texts(docs, labels, label)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's quality score and whether its label was held out from training."""
    model = quality.fit_quality(read_training_texts(spark, folder, "quality"))
    return _build_score_report(
        quality.score_quality(read_documents(spark, folder), model)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's toxicity score and whether its label was held out from training."""
    model = toxicity.fit_toxicity(read_training_texts(spark, folder, "toxic"))
    return _build_score_report(
        toxicity.score_toxicity(read_documents(spark, folder), model)
    )


def _build_score_report(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's main language and language mixture, using a model trained on 75% of the documents."""
    docs = read_documents(spark, folder)
    held_out = is_held_out(fold=2, folds=4)
    predictions = languages.identify_languages(
        docs, languages.fit_language_model(docs.filter(~held_out))
    )
    mixture_sql = "array_join(transform(languages, part -> part.lang || ':' || round(part.share, 3)), ',')"
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        *aliased_columns(mixture=mixture_sql),
    )


def load_byte_piece_aligner(tokenizer_folder: str | None = None) -> alignment.Aligner:
    return alignment.Aligner(
        encoders.load_byte_level_bpe(
            read_tokenizer(BYTE_BPE_JSON_FILE, tokenizer_folder)
        ),
        encoders.SentencePieceEncoder(
            get_tokenizer_path(PIECE_BPE_FILE, tokenizer_folder).read_bytes()
        ),
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report how each text's byte-level and SentencePiece tokens align, and how frequent its alignment links are."""
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    output_cols = [
        "doc_id",
        *count_cols,
        *aliased_columns(groups_sha256="IF(n_groups = 0, '', sha2(notation, 256))"),
    ]
    aligner = load_byte_piece_aligner(tokenizer_folder)
    link_support = alignment.compute_link_support(
        read_documents(spark, folder), aligner, [*count_cols, "notation"], output_cols
    )
    return link_support.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )
