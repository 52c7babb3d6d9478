-- Distinct trial customers per local day (the streamed count must equal it).
select cast(timezone('UTC', created_at) + interval 7 hour as date) as local_date,
       count(distinct customer_id) as trials
from trial_registration
where created_at is not null and customer_id is not null
group by 1
