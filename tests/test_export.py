"""CSV export: header, NULL as an empty field, quoting, UTF-8 and fixed decimals."""

from tripstar.plans import warehouse
from tripstar.sources.tables import work_dir


def test_csv_lines(spark):
    # Borough names made up for the test, with a comma, a quote, an accent and a trailing blank.
    df = spark.createDataFrame(
        [("North, East", "DIURNO (6h-22h)", 7, 12.5), ('Say "hi"', "NOCTURNO (22h-6h)", 23, 1 / 3),
         ("Crème ", "DIURNO (6h-22h)", 8, 2.0), (None, "NOCTURNO (22h-6h)", 0, 10.0)],
        "borough string, day_night_band string, hour_of_day int, avg_mph double",
    )
    path = work_dir(spark, "test-export") + "/csv"
    warehouse.export_csv(df, path, decimals={"avg_mph": 12})
    lines = [r.line for r in warehouse.read_lines(spark, path).orderBy("line_no").collect()]
    assert lines == [
        "BOROUGH,DAY_NIGHT_BAND,HOUR_OF_DAY,AVG_MPH",
        '"North, East",DIURNO (6h-22h),7,12.500000000000',
        '"Say ""hi""",NOCTURNO (22h-6h),23,0.333333333333',
        "Crème ,DIURNO (6h-22h),8,2.000000000000",
        ",NOCTURNO (22h-6h),0,10.000000000000",
    ]
