import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session

    spark = build_session("local[4]", shuffle_partitions=4)
    if not spark.sparkContext.getConf().get("spark.checkpoint.dir", None):
        spark.stop()
        spark = build_session("local[4]", shuffle_partitions=4,
                              **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="quarry-ckpt-")})
    yield spark
    spark.stop()
