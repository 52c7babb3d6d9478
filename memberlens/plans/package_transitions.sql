-- What members take next when a package or trial ends, per week of ending.
with labelled as (
  select *, case when product_name is null then '5.Free trial'
                 when contains(product_name, '1 Năm') then '1.Gói 1 Năm'
                 when contains(product_name, '1 Tháng') then '3.Gói 1 Tháng'
                 when contains(product_name, '3 Tháng') then '2.Gói 3 Tháng'
                 when contains(product_name, '6 Tháng') then '4.Gói 6 Tháng'
                 else 'unknown' end as label
  from member_snapshot
),
periods as (
  select customer_id, order_id, min(created_date) as starts, max(label) as package,
         max("date") filter (where type = 'deactive') as ended
  from labelled group by customer_id, order_id
),
followed as (
  select p.*, coalesce((select min_by(n.package, (n.starts, n.order_id)) from periods n
                        where n.customer_id = p.customer_id
                          and (n.starts, n.order_id) > (p.starts, p.order_id)), 'none') as next_package
  from periods p where ended is not null
),
counted as (
  select isoyear(ended) || '-' || week(ended) as iosyearweek, package, next_package, count(*) as periods
  from followed group by all
)
select *, periods / sum(periods) over (partition by iosyearweek, package) as share from counted
