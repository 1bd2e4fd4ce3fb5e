from collections import defaultdict

from stockroom.llm.lines import without_boilerplate


def test_matches_brute_force(spark):
    rows = []
    for i in range(1, 301):
        lines = [f"own line {i}", ""]
        lines += [f"spread {k}" for k in range(1, 16) if i % 16 < k]  # on k sites
        rows.append((i, "\n".join(lines + [" padded notice "] * 2), f"site{i % 16}", "x"))
    rows += [(901, None, None, "x"), (902, "", None, "x"), (903, "spread 9", None, "x")]
    sites, first = defaultdict(set), {}
    for i, text, site, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip(" "):
                sites[line.strip(" ")].add(site)
                first.setdefault(line.strip(" "), i)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines_removed string")
    got = {r.doc_id: r for r in without_boilerplate(docs, min_sites=10).collect()}
    assert len(got) == len(rows) and docs.columns[:3] == ["doc_id", "text", "source"]
    for i, text, _, _ in rows:
        if text is None:
            assert got[i].text is None
            continue
        lines = text.split("\n")
        left = [x for x in lines if len(sites[x.strip(" ")]) < 10 or first[x.strip(" ")] == i]
        assert got[i].text == "\n".join(left)
        assert got[i].n_lines_removed == len(lines) - len(left)
    assert got[903].text == ""  # nine sites and the missing one


def test_repeated_and_missing_ids(spark):
    rows = [(1, "notice\na", f"s{i}") for i in range(5)] + [(2, "notice\nb", "s7"), (None, "notice\nc", "s8")]
    got = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=5)
    assert sorted(r.text for r in got.collect()) == ["b", "c"] + ["notice\na"] * 5


def test_empty_table(make_docs):
    assert without_boilerplate(make_docs([])).count() == 0
