"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; each result is
written as Parquet and read back before the next stage. All but the last return
documents with their usual columns.
"""

import os

from cinelytics.llm.common import documents, stored
from cinelytics.llm.lines import deduplicate_lines
from cinelytics.llm.packing import pack_documents
from cinelytics.llm.quality import apply_quality_rules
from cinelytics.llm.secrets import redact_secrets
from cinelytics.llm.simhash import drop_near_duplicates


def _ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_stage(spark, docs, tables_dir):
    """Reject junk and depleted documents; take boilerplate lines out of the others."""
    return apply_quality_rules(docs)


def line_dedup_stage(spark, docs, tables_dir):
    """Keep each line only in the earliest document that has it."""
    return deduplicate_lines(docs).select(*docs.columns)


def near_duplicate_stage(spark, docs, tables_dir):
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def secret_stage(spark, docs, tables_dir):
    """Mask credentials in the texts."""
    return redact_secrets(docs, _ranks_file())


def packing_stage(spark, docs, tables_dir):
    """Token ids of all documents, cut and packed into sequences of 2048."""
    return pack_documents(docs, _ranks_file(), with_ids=True)


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_dedup_stage),
    ("SimHash near-dedup", near_duplicate_stage),
    ("secret scans", secret_stage),
    ("packing", packing_stage),
]


def run(spark, tables_dir):
    """Apply all stages to the documents table and return the packed pieces."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "_"))
    return docs
