"""Settings that every job relies on."""

import pandas as pd
from pyspark.sql import functions as F

from quarry.session import prepare


def test_python_workers_get_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"mb": [batch["text"].str.len().sum() / 1e6]})

    # Made-up texts of 20 kB.
    texts = prepare(spark).range(0, 1500, 1, 1).select(F.repeat(F.lit("ab"), 10_000).alias("text"))
    found = [r.mb for r in texts.mapInPandas(sizes, "mb double").collect()]
    assert sum(found) == 30 and max(found) < 6
