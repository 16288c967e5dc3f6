-- The PM2.5 bands: concentrations, ends included, and the index at both ends.
SELECT low::DOUBLE AS low, high::DOUBLE AS high, index_low, index_high
FROM (VALUES
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500)
) AS band(low, high, index_low, index_high)
