from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from wildgrid.llm.tokens import default_tokenizer


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a document's token IDs directly from the tokenizer library and appends 0."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")
