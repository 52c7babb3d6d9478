-- One row per active subscription and local day it covers.
select id, customer_id,
       cast(unnest(generate_series(cast(timezone('UTC', start_date) + interval 7 hour as date),
                                   cast(timezone('UTC', end_date) + interval 7 hour as date),
                                   interval 1 day)) as date) as active_date
from member_subscription
where status = 1 and start_date is not null and end_date is not null
