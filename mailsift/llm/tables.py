"""Schemas of the source tables used to build training data."""

from mailsift.sources.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    optional=("lang", "source", "n_chars"),
)

PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})

BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})

LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int"})
