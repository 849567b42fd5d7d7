from mlworks.plans import exchange, films


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_catalog_comes_back_unchanged(spark, tables):
    catalog = films.films(spark, tables).where("size(genre_flags) = 19")
    assert _rows(exchange.film_catalog_text_exchange(spark, tables)) == _rows(catalog)


def test_odd_texts_survive_and_short_records_are_kept_apart(spark, tmp_path):
    # Titles made up for the test, to hold everything that could break a line of text.
    titles = ["a|b", "\\", "\\|", "|\\", "\\p", "\\\\p", "\\N", "", None, " x ", "line\nbreak\r\n", '"q"', "é\t,", "\\n\\"]
    flags = [0, 1, None] + [0] * 16
    schema = "film_id long, title string, release_date string, video_release_date string, url string, genre_flags array<tinyint>"
    rows = [(i, t, t, None, "", flags) for i, t in enumerate(titles)]
    short = [(100, "short", None, None, None, [1, 0]), (101, "none", None, None, None, None)]
    exchange.write_film_catalog(spark.createDataFrame(rows + short, schema), f"{tmp_path}/text")
    loaded, malformed = exchange.read_film_catalog(spark, f"{tmp_path}/text")
    assert _rows(loaded) == _rows(spark.createDataFrame(rows, schema))
    assert sorted(r.reason for r in malformed.collect()) == ["5 fields instead of 24", "7 fields instead of 24"]
