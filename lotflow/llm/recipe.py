"""Production corpus configuration: trusted text selection and source mixing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotflow.llm.corpus import broadcast_if_small
from lotflow.llm.curriculum import assign_schedules_round_robin, with_training_positions
from lotflow.llm.quality_rules import NgramRatios, fit_ngram_ratios

# Source weights at the start, middle and end of training, averaging 5, 2 and 1 over the full run. The bulk
# sources dominate early, and weight then shifts to the others.
SCHEDULES = ((6.0, 5.5, 3.0), (1.5, 2.0, 2.5), (0.5, 0.5, 2.5))
# Size of the mix as a multiple of the corpus word count. No document is used more than MAX_EPOCHS times.
BUDGET = 1.5
MAX_EPOCHS = 2


def fit_trusted_ratios(docs: DataFrame, labels: DataFrame) -> NgramRatios:
    """Fit n-gram ratios on `docs`, using those labelled high quality and not toxic as the trusted set."""
    trusted_ids_df = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return fit_ngram_ratios(
        docs, docs.join(broadcast_if_small(trusted_ids_df), "doc_id", "left_semi")
    )


def apply_training_mix(docs: DataFrame) -> DataFrame:
    return with_training_positions(
        docs, assign_schedules_round_robin(docs, SCHEDULES), BUDGET, MAX_EPOCHS
    )
