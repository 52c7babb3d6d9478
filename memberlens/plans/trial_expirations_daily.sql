-- Trial subscriptions ending per local day, by the payment of their registrations.
with s as (
  select s.customer_id, cast(timezone('UTC', s.end_date) + interval 7 hour as date) as end_local_date,
         exists (select 1 from trial_registration t where t.trial_sub_id = s.id and t.payment_method = 'cybersource') as card,
         exists (select 1 from trial_registration t where t.trial_sub_id = s.id and t.payment_method <> 'cybersource') as other
  from member_subscription s
  where s.id in (select trial_sub_id from trial_registration) and s.end_date is not null
)
select end_local_date,
       count(distinct customer_id) as expired,
       count(distinct case when card then customer_id end) as expired_card,
       count(distinct case when other then customer_id end) as expired_other
from s group by 1
