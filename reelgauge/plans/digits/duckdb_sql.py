"""DuckDB reference SQL for testing image preprocessing. Constants are named after their queries."""

_READABLE_IMAGES = """(
    SELECT * FROM digit_images
    WHERE len(pixels) = 784 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 784
)"""

IMAGE_NORMALISE = f"""
SELECT image_id, data_split, label,
    list_transform(pixels, lambda p: ((p::DOUBLE / 255 - 0.1307) / 0.3081)::FLOAT) AS features
FROM {_READABLE_IMAGES}
"""

PIXEL_STATS_FIT = f"""
WITH cells AS (
    SELECT unnest(range(784))::INT AS position, unnest(pixels)::DOUBLE / 255 AS grey
    FROM {_READABLE_IMAGES} WHERE data_split = 'train'
)
SELECT position, count(*) AS images, avg(grey) AS mean, stddev_pop(grey) AS stddev,
    (SELECT avg(grey) FROM cells) AS overall_mean,
    (SELECT stddev_pop(grey) FROM cells) AS overall_stddev
FROM cells GROUP BY 1
"""
