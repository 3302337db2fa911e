import hypothesis
import pytest

from crewmart.llm.tables import default_tokenizer_file
from tests.support import settings

hypothesis.settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    max_examples=200,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(autouse=True)
def as_if_large(request):
    """Disable automatic broadcast joins so that small tables are planned like large ones."""
    if "spark" not in request.fixturenames:
        yield
        return
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(request.getfixturevalue("spark"), conf_overrides):
        yield


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    try:
        return default_tokenizer_file()
    except KeyError:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
