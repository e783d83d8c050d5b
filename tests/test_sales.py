"""Sales jobs on hand-built lines, checked against a plain-Python reading of the rule."""

from collections import Counter, defaultdict

from opsledger.plans import sales_jobs

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, value string"

# Made-up sales lines: valid ones and the kinds of damage the files carry.
LINES = {
    "f1.txt": [
        "date ville produit prix",
        "15/03/2024 Rabat ordinateur 1200",
        "15/03/2024 Rabat ordinateur 1200",
        "01/01/2023 Fès souris +007",
        "02/02/2025 Fès clavier -50",
        "",
        "31/02/2024 Rabat écran 300",
        "1/4/2025 Rabat écran 10",
        "2024-03-15 Fès câble 5",
        "10/10/2024 Rabat câble 12.5",
        "10/10/2024 Rabat câble 2147483648",
        "10/10/2024 Rabat câble 2147483647",
    ],
    "f2.txt": [
        "10/10/2024  Rabat câble 4",
        "10/10/2024 Casa Blanca câble 4",
        "10/10/2024 rabat câble 4 extra fields",
        "10/10/2024 Rabat câble 6 ",
        "10/10/2024 Rabat câble 6\t",
        "10/10/2024 Rabat câble",
        "10/10/2024 Rabat câble ٤٢",
        "stray text",
        "11/11/2024 Fés souris 3",
    ],
    "f3.txt": ["abc"],
}


def sale_rows():
    rows, line_id = [], 0
    for name, lines in LINES.items():
        for no, value in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, value))
    return rows


def expected_sale(value):
    """The sales line rule, written plainly in Python: (date, city, product, price) or None."""
    fields = value.split(" ")
    while fields and fields[-1] == "":
        fields.pop()
    if value == "" or len(fields) < 4:
        return None
    text = fields[3]
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all(ch.isdecimal() for ch in body):
        return None
    price = int(text[0] + "".join(str(int(ch)) for ch in body) if text[0] in "+-" else "".join(str(int(ch)) for ch in body))
    if not -(2**31) <= price < 2**31:
        return None
    return fields[0], fields[1], fields[2], price


def expected_year(date):
    day, month, year = date.split("/") if date.count("/") == 2 else ("", "", "")
    if not (len(day) == 2 and len(month) == 2 and len(year) == 4 and (day + month + year).isdigit()):
        return None
    import datetime

    try:
        return datetime.date(int(year), int(month), int(day)).year
    except ValueError:
        return None


def rows_of(df):
    """Rows as tuples in a stable order that tolerates NULLs."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def folder_with_lines(table_folder):
    return table_folder(sale_text=(sale_rows(), LINE_SCHEMA))


def test_ingest_and_rejects_split_every_line(spark, table_folder):
    folder = folder_with_lines(table_folder)
    typed = {r.line_id: (r.date, r.ville, r.produit, r.prix) for r in sales_jobs.sales_ingest(spark, folder).collect()}
    rejected = {r.line_id: r for r in sales_jobs.sales_rejects(spark, folder).collect()}
    for line_id, name, no, value in sale_rows():
        want = expected_sale(value)
        if want is None:
            assert line_id in rejected and line_id not in typed, value
            assert rejected[line_id].raw == value and rejected[line_id].file_name == name
            assert rejected[line_id].line_no == no
        else:
            assert typed[line_id] == want, value
    assert set(typed) | set(rejected) == {r[0] for r in sale_rows()}


def test_reject_reasons(spark, table_folder):
    folder = folder_with_lines(table_folder)
    reasons = {r.raw: r.reason for r in sales_jobs.sales_rejects(spark, folder).collect()}
    assert reasons[""] == "empty line"
    assert reasons["10/10/2024 Rabat câble"] == "fewer than four fields"
    assert reasons["10/10/2024 Rabat câble 12.5"] == "price is not an integer"
    assert reasons["10/10/2024 Rabat câble 2147483648"] == "price outside the 32-bit range"
    assert reasons["date ville produit prix"] == "price is not an integer"


def test_line_count_counts_every_raw_line(spark, table_folder):
    folder = folder_with_lines(table_folder)
    assert sales_jobs.sales_line_count(spark, folder).collect()[0].total_ventes == len(sale_rows())


def test_revenue_reports_match_brute_force(spark, table_folder):
    folder = folder_with_lines(table_folder)
    by_city, by_city_year = Counter(), Counter()
    for _, _, _, value in sale_rows():
        sale = expected_sale(value)
        if sale:
            by_city[sale[1]] += sale[3]
            by_city_year[(sale[1], expected_year(sale[0]))] += sale[3]
    got_city = [(r.ville, r.total_prix) for r in sales_jobs.sales_by_city(spark, folder).collect()]
    assert got_city == sorted(by_city.items())
    got = [(r.ville, r.annee, r.total_prix) for r in sales_jobs.sales_by_city_year(spark, folder).collect()]
    want = sorted(((c, y, t) for (c, y), t in by_city_year.items()), key=lambda r: (r[0], r[1] is not None, r[1] or 0))
    assert got == want
    sql = [(r.ville, r.annee, r.total_prix) for r in sales_jobs.sales_by_city_year_sql(spark, folder).collect()]
    assert sql == got


def test_sum_uses_64_bits(spark, table_folder):
    rows = [(i, "big.txt", i, f"01/01/2024 Rabat pc {2**31 - 1}") for i in range(1, 4)]
    folder = table_folder(sale_text=(rows, LINE_SCHEMA))
    assert sales_jobs.sales_by_city(spark, folder).collect()[0].total_prix == 3 * (2**31 - 1)


def test_sql_filter_binds_city_and_price(spark, table_folder):
    folder = folder_with_lines(table_folder)
    got = sales_jobs.sales_sql_filter(spark, folder, city="Rabat", min_price=1200).collect()
    assert sorted(r.prix for r in got) == [1200, 1200, 2147483647]
    quoted = sales_jobs.sales_sql_filter(spark, folder, city="Rabat' OR '1'='1", min_price=0).collect()
    assert quoted == []


def test_file_quality(spark, table_folder):
    folder = folder_with_lines(table_folder)
    got = {r.file_name: r for r in sales_jobs.sales_file_quality(spark, folder).collect()}
    for name, lines in LINES.items():
        sales = [expected_sale(v) for v in lines]
        valid = [s for s in sales if s]
        assert got[name].n_lines == len(lines)
        assert got[name].n_valid == len(valid)
        assert got[name].n_rejected == len(lines) - len(valid)
        assert got[name].revenue == (sum(s[3] for s in valid) if valid else None)


def test_report_writes_the_same_reports(spark, table_folder):
    folder = folder_with_lines(table_folder)
    report = [tuple(r) for r in sales_jobs.sales_report(spark, folder).collect()]
    assert report == [tuple(r) for r in sales_jobs.sales_by_city_year(spark, folder).collect()]


def test_stream_and_merges_equal_the_batch_report(spark, table_folder):
    folder = folder_with_lines(table_folder)
    batch = rows_of(sales_jobs.sales_by_city_year(spark, folder))
    for arrivals in (1, 4):
        stream = sales_jobs.sales_stream_by_city_year(spark, folder, arrivals=arrivals)
        assert rows_of(stream.select("ville", "annee", "total_prix")) == batch
    merged = sales_jobs.sales_totals_merge(spark, folder, groups=2)
    assert rows_of(merged) == batch


def test_hot_city_is_one_group_of_all_its_lines(spark, table_folder):
    rows = [(i, f"f{i % 7}.txt", i, f"01/0{1 + i % 9}/2024 Hot pc {i % 100}") for i in range(1, 2001)]
    rows += [(3000 + i, "g.txt", i, f"01/01/2024 Cold{i} pc 1") for i in range(50)]
    folder = table_folder(sale_text=(rows, LINE_SCHEMA))
    totals = defaultdict(int)
    for _, _, _, value in rows:
        sale = expected_sale(value)
        totals[sale[1]] += sale[3]
    got = {r.ville: r.total_prix for r in sales_jobs.sales_by_city(spark, folder).collect()}
    assert got == dict(totals)


def test_rejects_by_reason_count_every_rejected_line(spark, table_folder):
    folder = folder_with_lines(table_folder)
    rejects = sales_jobs.sales_rejects(spark, folder).collect()
    want = Counter((r.file_name, r.reason) for r in rejects)
    got = {(r.file_name, r.reason): r.n_lines for r in sales_jobs.sales_rejects_by_reason(spark, folder).collect()}
    assert got == dict(want)
    assert sum(got.values()) == sum(1 for _, _, _, v in sale_rows() if expected_sale(v) is None)
