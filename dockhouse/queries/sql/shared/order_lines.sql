-- uses: spelled_of_ext_order_lines
SELECT whole[1] AS l_orderkey, whole[2] AS l_productkey, whole[3] AS l_suppkey, whole[4] AS l_linenumber,
    try_cast(number[5] AS DECIMAL(12, 2)) AS l_quantity,
    try_cast(number[6] AS DECIMAL(12, 2)) AS l_extendedprice,
    try_cast(number[7] AS DECIMAL(12, 2)) AS l_discount,
    try_cast(number[8] AS DECIMAL(12, 2)) AS l_tax,
    if(length(f[9]) <= 1, f[9], NULL) AS l_returnflag,
    if(length(f[10]) <= 1, f[10], NULL) AS l_linestatus,
    day[11] AS l_orderdate1,
    if(regexp_full_match(file_path[16:25], '\d{4}/\d\d/\d\d'), try_cast(file_path[16:25] AS DATE), NULL)
        AS l_orderdate,
    day[12] AS l_commitdate, day[13] AS l_receiptdate,
    if(length(f[14]) <= 25, f[14], NULL) AS l_shipinstruct,
    if(length(f[15]) <= 10, f[15], NULL) AS l_shipmode,
    if(length(f[16]) <= 44, f[16], NULL) AS l_comment,
    file_path,
    try_cast(regexp_extract(file_path[32], '\d') AS BIGINT) AS l_region,
    try_cast(regexp_extract(file_path[34], '\d') AS BIGINT) AS l_division,
    coalesce(len(f), 0) AS field_count
FROM spelled_of_ext_order_lines
