-- Calendar days inside selected flood events.
WITH @include(event_days)@
SELECT date, count(DISTINCT event_id) AS events,
       CASE WHEN date BETWEEN DATE '2000-01-01' AND DATE '2012-12-31' THEN 'train'
            WHEN date BETWEEN DATE '2013-01-01' AND DATE '2015-12-31' THEN 'validation'
            WHEN date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN 'test'
            ELSE 'other' END AS split
FROM days GROUP BY date
