from pyspark.sql import functions as F

from closequarters.plans import jobs


def test_approximate_traffic_is_close_to_exact(spark, smallest):
    exact = jobs.area_traffic_job(spark, smallest).withColumnsRenamed({"reports": "e_reports", "vessels": "e_vessels"})
    approx = jobs.area_traffic_approx_job(spark, smallest).withColumnsRenamed(
        {"reports": "a_reports", "vessels": "a_vessels"}
    )
    joined = exact.join(approx, ["area_id", "day"], "full_outer").collect()
    assert joined and len(joined) == exact.count()
    for r in joined:
        assert r["e_reports"] == r["a_reports"]
        assert abs(r["a_vessels"] - r["e_vessels"]) <= max(1, 0.05 * r["e_vessels"])


def test_area_boxes_contain_their_centres(spark, smallest):
    boxes = jobs.area_boxes_job(spark, smallest)
    areas = spark.read.parquet(f"{smallest}/sea_areas.parquet")
    inside = boxes.join(areas, "area_id").filter(
        F.col("center_lat").between(F.col("lat_min"), F.col("lat_max"))
        & F.col("center_lon").between(F.col("lon_min"), F.col("lon_max"))
    )
    assert inside.count() == areas.count()
