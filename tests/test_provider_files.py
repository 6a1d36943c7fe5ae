"""Provider files with changing headers on made-up rows."""

import pytest

from costlens.sources.feeds import import_provider_files


def test_headers_are_recognised_and_missing_ones_named(spark, tmp_path):
    (tmp_path / "old.csv").write_text('PRVDR_NUM,Fac_Name,CITY_NAME,STATE_CD\n010001," Élan, ""North"" ",,AL\n')
    (tmp_path / "new.csv").write_text('Beds,State,City,Provider Name,ccn,Zip Code\n12,TX,Waco,"",450002,01234\n')
    (tmp_path / "bad.csv").write_text("CCN,CITY\n1,Waco\n")
    rows = import_provider_files(spark, [str(tmp_path / "old.csv"), str(tmp_path / "new.csv")]).collect()
    assert [tuple(r) for r in rows] == [
        ("010001", ' Élan, "North" ', None, "AL", None, None), ("450002", "", "Waco", "TX", "01234", 12)]
    with pytest.raises(ValueError, match="hospital_name, state"):
        import_provider_files(spark, [str(tmp_path / "bad.csv")])
