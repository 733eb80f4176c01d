SELECT symbol, ts::DATE AS point_date, count(*) AS points, avg(lower_bound) AS lower_bound,
       avg(upper_bound) AS upper_bound, avg(upper_bound - lower_bound) AS band_width,
       avg((upper_bound - lower_bound) / nullif(price, 0) * 100) AS band_width_pct,
       if(count(upper_bound) > 0, 'Sim', 'Não') AS has_band
FROM timeline
GROUP BY ALL
