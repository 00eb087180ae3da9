-- First returning test person with stand-in score above 0.6, else the first returning test person.
WITH sp AS ({{time_split}}),
sc AS ({{stand_in_scores}}),
r AS (SELECT sp.customer_id, sp.returned, sc.score,
             ROW_NUMBER() OVER (ORDER BY CASE WHEN sc.score > 0.6 THEN 0 ELSE 1 END, sp.first_order_date, sp.customer_id) AS rn
      FROM sp LEFT JOIN sc ON sp.customer_unique_id = sc.customer_unique_id
      WHERE sp.split = 'test' AND sp.returned = 1)
SELECT customer_id, returned, score FROM r WHERE rn = 1
