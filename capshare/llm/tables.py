"""Input table definitions for the corpus."""

from capshare.sources.schemas import INT, LONG, TEXT, build_schema
from capshare.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
)
LABELS = Table("labels", build_schema(doc_id=LONG, quality=INT, toxic=INT))
BENCHMARK = Table("benchmark", build_schema(item_id=LONG, text=TEXT))
PAGES = Table("pages", build_schema(page_id=LONG, url=TEXT))
