"""Calendar dimension attributes on known days."""

from ratemart.plans.marts import dim_date

ROWS = {
    20200101: (2020, 1, "January", 1, 3, "Wednesday"),
    20210103: (2021, 1, "January", 53, 7, "Sunday"),
    20240229: (2024, 1, "February", 9, 4, "Thursday"),
    20241230: (2024, 4, "December", 1, 1, "Monday"),
    20301231: (2030, 4, "December", 1, 2, "Tuesday"),
}


def test_calendar_rows(spark):
    cal = dim_date(spark)
    assert cal.count() == 4018
    got = {
        r.date_key: (r.year_number, r.quarter_number, r.month_name, r.week_of_year, r.day_of_week, r.day_name)
        for r in cal.where(cal.date_key.isin(list(ROWS))).collect()
    }
    assert got == ROWS
