"""JDBC partitioning helpers (no database is contacted)."""

from wareflow.sources.jdbc import hash_predicates


def test_hash_predicates_cover_every_bucket_once():
    preds = hash_predicates("ORA_HASH(officer_code, 3)", 4)
    assert preds[0] == "ORA_HASH(officer_code, 3) = 0 OR ORA_HASH(officer_code, 3) IS NULL"
    assert preds[1:] == [f"ORA_HASH(officer_code, 3) = {i}" for i in range(1, 4)]
