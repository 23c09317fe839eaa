"""Reader for a directory of corpus tables."""

from stationload.sources.tables import TableReader


class Corpus(TableReader):
    """Reads documents, their labels, benchmark items, web pages, chat turns and embeddings."""

    columns = {
        "documents": {
            "doc_id": "bigint",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "bigint",
        },
        "labels": {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
        "benchmark": {"item_id": "bigint", "text": "string"},
        "pages": {"page_id": "bigint", "url": "string", "html": "string"},
        "conversations": {
            "conv_id": "bigint",
            "turn": "bigint",
            "role": "string",
            "text": "string",
        },
        "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    }
