-- The vertices of every ring that lies within its value, whether or not the whole value is readable.
SELECT source, row_no, member_no, ring_no,
       (row_number() OVER (PARTITION BY source, row_no ORDER BY member_no, ring_no, place) - 1)::INT AS vertex_no,
       unhex(hex_word(x_word))::BIT::DOUBLE AS x, unhex(hex_word(y_word))::BIT::DOUBLE AS y
FROM (SELECT *, little::INT || digits[place + 1:place + 16] AS x_word,
             little::INT || digits[place + 17:place + 32] AS y_word
      FROM (SELECT *, unnest(range(used - 16 * width * size, used, 16 * width)) AS place
            FROM wkb_steps JOIN stored_geometry USING (source, row_no)
            WHERE ok AND size > 0 AND used <= length(digits)))
