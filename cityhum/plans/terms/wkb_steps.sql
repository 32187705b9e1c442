-- A walk through each WKB value, one member header or one ring per step. `used` counts hex digits.
SELECT source, row_no, (header & 536870911) % 1000 AS kind,
       if(kind > 3, body + 8, 0)::BIGINT AS used,
       if(kind > 3, TRY_CAST('0x' || hex_word(amount) AS BIGINT), 1) AS members_left,
       0::BIGINT AS rings_left, -1 AS member_no, -1 AS ring_no, true AS little, 2::BIGINT AS width,
       NULL::BIGINT AS size, kind BETWEEN 1 AND 6 AND digits[:2] IN ('00', '01') AS ok
FROM (SELECT *, digits[2] || digits[3:10] AS word, TRY_CAST('0x' || hex_word(word) AS BIGINT) AS header,
             if(header & 536870912 > 0, 18, 10) AS body, digits[2] || digits[body + 1:body + 8] AS amount
      FROM stored_geometry)
UNION ALL
SELECT source, row_no, kind,
       if(in_member, used + if(simple = 1, 0, 8) + 16 * width * n, body + if(simple = 3, 8, 0)),
       members_left - (NOT in_member)::INT, if(in_member, rings_left - 1, if(simple = 3, n, 1)),
       member_no + (NOT in_member)::INT, if(in_member, ring_no + 1, -1), is_little,
       if(in_member, width, 2 + bit_count(header >> 30) + bit_count((header & 536870911) // 1000)),
       if(in_member, n, NULL),
       in_member OR ((header & 536870911) % 1000 = simple AND digits[used + 1:used + 2] IN ('00', '01'))
FROM (SELECT *, rings_left > 0 AS in_member, (kind - 1) % 3 + 1 AS simple,
             if(in_member, little, digits[used + 1:used + 2] = '01') AS is_little,
             is_little::INT || digits[used + 3:used + 10] AS word, TRY_CAST('0x' || hex_word(word) AS BIGINT) AS header,
             used + if(in_member, 0, if(header & 536870912 > 0, 18, 10)) AS body,
             is_little::INT || digits[body + 1:body + 8] AS amount,
             if(simple = 1, 1, TRY_CAST('0x' || hex_word(amount) AS BIGINT)) AS n
      FROM wkb_steps JOIN stored_geometry USING (source, row_no)
      WHERE ok AND used < length(digits) AND members_left + rings_left > 0)
