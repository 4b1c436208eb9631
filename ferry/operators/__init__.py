"""DataFrame -> DataFrame operators. None collects rows to the driver or needs a UDF."""
