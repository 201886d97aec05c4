SELECT feature_name,
       CASE WHEN regexp_matches(description, 'PLN_AREA_N</th> <td>([^\n]*?)</td>')
            THEN regexp_extract(description, 'PLN_AREA_N</th> <td>([^\n]*?)</td>', 1)
            ELSE description END AS area_name
FROM boundary_features
