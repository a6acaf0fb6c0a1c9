"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the source table directory.
All but the last return unmodified rows of `documents`. The first stage drops null and empty texts,
and the second drops duplicate rows. Empty input gives empty output. Extra columns are preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from citeloom import storage
from citeloom.llm.decontamination import remove_contaminated
from citeloom.llm.frames import TEXT_DEFAULTS, save
from citeloom.llm.jobs import export_tokens, training_mix
from citeloom.llm.mixing import mixed_documents
from citeloom.llm.near_duplicates import remove_near_duplicates
from citeloom.llm.quality import filter_by_quality
from citeloom.scratch import release, scratch_scope
from citeloom.session import temporary_defaults
from citeloom.sources.corpus import Corpus
from citeloom.sources.readers import scan_parquet
from citeloom.sources.stages import pin_settings

_MARKER = "_FINISHED"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty texts."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group. Texts without words are not grouped."""
    return remove_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text."""
    return remove_contaminated(
        docs, Corpus(spark, sf_dir, new_job=False).scan("benchmark")
    )


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, returning each zero, one or two times."""
    return mixed_documents(docs, training_mix(docs))


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write token ids for every row, including duplicates, and return a listing read from disk."""
    return export_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = Corpus(spark, sf_dir).scan("documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            result = retain(save(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs


def run_with_restart(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `output_dir` and resume after an interruption.

    Each stage attempt writes to a new directory, so nothing is overwritten. `<stage>/_FINISHED`
    identifies the successful attempt, which contains `rows.parquet` and, for the last stage,
    `tokens`. Only the latest completed stage is needed to resume. Raises `StaleStateError` if the
    source tables have changed.
    """
    corpus = Corpus(spark, sf_dir)
    docs = corpus.scan("documents")
    source_paths = map(corpus.path, ("documents", "benchmark"))
    pin_settings(spark, output_dir, sources=storage.fingerprint(spark, *source_paths))
    pending = []
    for name, stage in reversed(STAGES):
        if checkpoint_dir := _find_completed_attempt(spark, f"{output_dir}/{name}"):
            docs = scan_parquet(spark, f"{checkpoint_dir}/rows.parquet")
            break
        pending.insert(0, (f"{output_dir}/{name}", stage))
    for folder, stage in pending:
        attempt = uuid.uuid4().hex[:12]
        options = {"output_dir": f"{folder}/{attempt}"} if stage is token_output else {}
        with scratch_scope(), temporary_defaults(spark, TEXT_DEFAULTS):
            stage(spark, docs, sf_dir, **options).write.parquet(
                f"{folder}/{attempt}/rows.parquet"
            )
        storage.write_text(spark, f"{folder}/{_MARKER}", attempt)
        docs = scan_parquet(spark, f"{folder}/{attempt}/rows.parquet")
    return docs


def _find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the completed attempt's path, or None if the marker is missing or partly written."""
    marker = f"{folder}/{_MARKER}"
    attempt = storage.exists(spark, marker) and storage.read_text(spark, marker)
    return (
        f"{folder}/{attempt}" if attempt in storage.list_names(spark, folder) else None
    )
