from unittest.mock import Mock

import pytest

from tallyhouse.plans.retries import with_retries


@pytest.mark.parametrize(("error", "attempts"), [(OSError, 3), (FileNotFoundError, 1)])
def test_retries_only_transient_errors(error, attempts):
    job = Mock(side_effect=error)
    with pytest.raises(error):
        with_retries(job, retries=2, wait_seconds=0)
    assert job.call_count == attempts
