"""Source table definitions for a corpus. Columns are read by name using an explicit schema."""

from stocktide.sources.shop import Source

DOCUMENTS = Source(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Source("labels", "doc_id bigint, toxic bigint")
PAGES = Source("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Source("embeddings", "vec_id bigint, embedding array<double>")
