-- Stock lines (qty >= 2) of fast-delivery products per warehouse and seller type.
select s.warehouse_id, w.name, w.code,
       case when p.seller_id = 1 then '1P' else '3P' end as seller,
       count(*) as "Number_of_product_id"
from stock_item s
left join warehouse_dim w on w.id = s.warehouse_id
left join product_dim p on p.product_id = s.product_id
where s.qty_available >= 2
  and s.product_id in (select product_id from product_attr where attribute_code = 'support_p2h_delivery')
group by all
