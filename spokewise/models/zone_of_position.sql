-- The zone of the enclosing row's lat and lon.
SELECT coalesce(arg_min(zone_name, precedence), 'Otra Zona')
FROM (
    VALUES
        (1, 'Roma / Condesa', 19.400, 19.430, -99.190, -99.155),
        (2, 'Reforma / Polanco', 19.420, 19.445, -99.220, -99.160),
        (3, 'Centro Histórico', 19.425, 19.445, -99.145, -99.120),
        (4, 'Doctores / Narvarte', 19.390, 19.420, -99.170, -99.140),
        (5, 'Tlatelolco / Tepito', 19.440, 19.465, -99.145, -99.120)
) AS zones (precedence, zone_name, south, north, west, east)
WHERE lat BETWEEN south AND north AND lon BETWEEN west AND east
