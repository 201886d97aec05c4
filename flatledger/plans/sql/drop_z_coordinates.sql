SELECT feature_name, geometry_type,
  CASE geometry_type
    WHEN 'Polygon' THEN [list_transform(CAST(CAST(coordinates AS JSON) AS DOUBLE[][][]),
                                        lambda r: list_transform(r, lambda p: p[1:2]))]
    WHEN 'MultiPolygon' THEN list_transform(CAST(CAST(coordinates AS JSON) AS DOUBLE[][][][]),
                                            lambda poly: list_transform(poly, lambda r: list_transform(r, lambda p: p[1:2])))
  END AS polygons
FROM boundary_features
