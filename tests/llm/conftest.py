"""Check that task code serialized in corpus tests does not need this library on executors."""

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer


class ExecutorWithoutLibrary(pickle.Unpickler):
    """Unpickler that simulates an executor without this library installed."""

    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "forecourt"
        ), f"executors would have to import {module}"
        return super().find_class(module, name)


@pytest.fixture(scope="package", autouse=True)
def task_code_is_self_contained():
    """Fail if deserializing task code requires importing this library.

    Local workers can import it from the working directory, which would mask the dependency.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, task_code) -> bytes:
        pickled = original_dumps(serializer, task_code)
        if not isinstance(task_code, Broadcast):
            ExecutorWithoutLibrary(io.BytesIO(pickled)).load()
        return pickled

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
        yield
