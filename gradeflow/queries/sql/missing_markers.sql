'', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'None'
