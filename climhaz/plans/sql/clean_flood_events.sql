-- Selected flood events with their date interval.
WITH @include(event_days)@
SELECT event_id, s AS start_date, e AS end_date, latitude, longitude, severity, deaths,
       displaced_people, main_cause, primary_country, validation_type
FROM iv
