-- Each customer's earliest subscription and its length in local days.
with r as (
  select *, row_number() over (partition by customer_id order by start_date nulls last, id) as rn
  from member_subscription where customer_id is not null
)
select customer_id, id, start_date, end_date,
       cast(cast(timezone('UTC', end_date) + interval 7 hour as date)
            - cast(timezone('UTC', start_date) + interval 7 hour as date) as integer) as days,
       status
from r where rn = 1
