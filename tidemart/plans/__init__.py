"""End-to-end jobs. Each job takes (spark, base) where base is the input folder."""
