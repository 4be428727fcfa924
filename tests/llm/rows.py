"""Small document tables for the tests of the text operators."""

DOCS = "doc_id long, text string"


def by_id(df, *columns, key="doc_id"):
    """``{id: (columns...)}``, or the bare value for one column."""
    found = [(r[key], tuple(r[c] for c in columns)) for r in df.collect()]
    assert len({k for k, _ in found}) == len(found)
    return {k: v if len(columns) > 1 else v[0] for k, v in found}
