-- Subscriptions taken after one of the customer's trials that are not trial subscriptions.
select distinct s.id, s.customer_id, s.status, s.created_at
from member_subscription s
join trial_registration t on t.customer_id = s.customer_id and t.trial_sub_id <= s.id
where s.id not in (select trial_sub_id from trial_registration)
